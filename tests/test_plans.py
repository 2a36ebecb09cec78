"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans.

Also checks two properties of the results: histogram counts add up to the
input, and answers do not depend on how the input is partitioned.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftwatch.plans import bookings as PB
from shiftwatch.plans import cancels as PC
from shiftwatch.plans import effects as PE
from shiftwatch.plans import facilities as PF
from shiftwatch.plans import quality as PQ
from shiftwatch.plans import schedules as PD
from shiftwatch.plans import shifts as PS
from shiftwatch.plans import state as PT
from shiftwatch.plans.snapshot import REPORTS, report_inputs, shared_work_dir
from shiftwatch.sources import extract as X
from shiftwatch.sources.logs import Logs, load_logs

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "PythonUDF",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

EXTRA = (
    ("booking_outcomes", lambda t: PB.booking_outcomes(t.bookings, t.cancels)),
    ("lead_time_quantiles", lambda t: PB.lead_time_quantiles(t.bookings, t.cancels)),
    ("current_shift_state", lambda t: PT.current_shift_state(t.shifts)),
    ("shift_version_history", lambda t: PT.shift_version_history(t.shifts)),
    ("upsert_shift_extract", lambda t: PT.upsert_shift_extract(t.shifts, t.extract)),
    ("ingest_shift_extract", lambda t: X.ingest_shift_extract(t.extract)),
    ("orphan_events", lambda t: PQ.orphan_events(t.shifts, t.bookings, t.cancels)),
    ("booking_lead_time_audit", lambda t: PQ.booking_lead_time_audit(t.bookings, t.shifts)),
    ("worker_overlapping_bookings", lambda t: PD.worker_overlapping_bookings(t.shifts, t.bookings, t.cancels)),
    ("worker_cancel_bursts", lambda t: PD.worker_cancel_bursts(t.cancels)),
    ("last_minute_effect_by_control", lambda t: PE.last_minute_effect_by_control(t.shifts, t.bookings, t.cancels)),
    ("standing_booking_failure", lambda t: PE.standing_booking_failure(t.bookings, t.cancels)),
    ("booking_survival_curve", lambda t: PE.booking_survival_curve(t.bookings, t.cancels)),
    ("shift_lifecycle", lambda t: PT.shift_lifecycle(t.shifts, t.bookings, t.cancels)),
    ("facility_churn_by_exposure", lambda t: PF.facility_churn_by_exposure(PF.facility_month_activity(t.shifts, t.cancels))),
)

# Reports with a stated error instead of one right answer; their own tests check that error.
APPROXIMATE = ("lead_time_quantiles",)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return load_logs(spark, sf001)


@pytest.mark.parametrize("name,build", REPORTS, ids=[n for n, _ in REPORTS])
def test_snapshot_plan_stays_in_the_jvm(logs, name, build):
    text = plan_text(build(report_inputs(logs)))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


@pytest.mark.parametrize("name,build", EXTRA, ids=[n for n, _ in EXTRA])
def test_plan_stays_in_the_jvm(logs, name, build):
    text = plan_text(build(logs))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_histogram_scan_reads_one_column(logs):
    text = plan_text(PB.booking_lead_time_histogram(logs.bookings))
    assert "ReadSchema: struct<lead_time:double>" in text or "struct<lead_time:double>" in text


def test_filters_reach_the_scan(logs):
    text = plan_text(PF.top_facilities_by_incidents(logs.cancels))
    assert "PushedFilters: [Or(EqualTo(action,NO_CALL_NO_SHOW),LessThan(lead_time,24.0)), IsNotNull(facility_id)]" in text
    text = plan_text(PC.worker_rebooking_after_cancel(logs.cancels, logs.bookings))
    assert "EqualTo(action,WORKER_CANCEL)" in text


def test_histogram_counts_add_up(logs):
    total = PB.booking_lead_time_histogram(logs.bookings).agg(F.sum("num_bookings")).first()[0]
    assert total == logs.bookings.count()


def test_segment_reports_agree_on_totals(logs):
    totals = set()
    for build in (PS.cancel_rate_by_shift_type, PS.cancel_rate_by_shift_length, PS.cancel_rate_by_charge,
                  PS.cancel_rate_by_weekday, PS.cancel_rate_by_start_hour, PS.cancel_rate_by_weekday_and_hour):
        r = build(logs.shifts, logs.cancels).agg(F.sum("total_shifts"), F.sum("cancellations")).first()
        totals.add(tuple(r))
    assert len(totals) == 1


def test_results_do_not_depend_on_partitioning(logs):
    scattered = Logs(
        shifts=logs.shifts.repartition(7),
        bookings=logs.bookings.repartition(5, "worker_id"),
        cancels=logs.cancels.repartition(3),
        extract=logs.extract,
    )
    plain, spread = report_inputs(logs), report_inputs(scattered)
    for name, build in REPORTS:
        if name in APPROXIMATE:
            continue
        a = sorted(map(tuple, build(plain).collect()), key=repr)
        b = sorted(map(tuple, build(spread).collect()), key=repr)
        assert a == b, name


def test_shared_outcome_reports_match_standalone_reports(spark, logs):
    """The snapshot's reports, fed by the written outcome tables, equal the standalone reports."""
    standalone = {
        "cancel_rate_by_booking_lead_time": PB.cancel_rate_by_booking_lead_time(logs.bookings, logs.cancels),
        "cancel_rate_by_booking_window": PB.cancel_rate_by_booking_window(logs.bookings, logs.cancels),
        "late_cancel_origin": PB.late_cancel_origin(logs.bookings, logs.cancels),
        "late_cancel_lift": PB.late_cancel_lift(logs.bookings, logs.cancels),
        "booking_cutoff_sensitivity": PB.booking_cutoff_sensitivity(logs.bookings, logs.cancels),
        "cancel_rate_by_shift_type": PS.cancel_rate_by_shift_type(logs.shifts, logs.cancels),
        "cancel_rate_by_shift_length": PS.cancel_rate_by_shift_length(logs.shifts, logs.cancels),
        "cancel_rate_by_charge": PS.cancel_rate_by_charge(logs.shifts, logs.cancels),
        "cancel_rate_by_weekday": PS.cancel_rate_by_weekday(logs.shifts, logs.cancels),
        "cancel_rate_by_start_hour": PS.cancel_rate_by_start_hour(logs.shifts, logs.cancels),
        "cancel_rate_by_weekday_and_hour": PS.cancel_rate_by_weekday_and_hour(logs.shifts, logs.cancels),
        "marketplace_health": PS.marketplace_health(logs.shifts, logs.cancels),
        "monthly_marketplace_health": PS.monthly_marketplace_health(logs.shifts, logs.cancels),
    }
    shared = report_inputs(logs, shared_work_dir(spark, "shared-outcome-test"))
    builds = dict(REPORTS)
    for name, df in standalone.items():
        got = builds[name](shared)
        assert got.columns == df.columns, name
        assert got.collect() == df.collect(), name
