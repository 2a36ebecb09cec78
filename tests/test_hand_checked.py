"""Reports on the hand-checked marketplace, row for row, including row order."""

from __future__ import annotations

import pytest

import fixtures as X
from shiftwatch.plans import bookings as PB
from shiftwatch.plans import cancels as PC
from shiftwatch.plans import facilities as PF
from shiftwatch.plans import shifts as PS


@pytest.fixture(scope="module")
def logs(spark):
    return X.shifts(spark), X.bookings(spark), X.cancels(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_financial_impact_prices_each_logged_shift(logs):
    shifts, _, cancels = logs
    got = rows(PC.cancel_financial_impact(cancels, shifts))
    # S1 is valued twice (two cancels), the orphan S8 is dropped, S5's NULL value is counted but not averaged.
    assert got == [("WORKER_CANCEL", 4, 360.0, 1080.0, 205.2), ("NO_CALL_NO_SHOW", 1, 160.0, 160.0, 30.4)]


def test_flagship_fans_out_and_buckets_edges(logs):
    _, bookings, cancels = logs
    got = rows(PB.cancel_rate_by_booking_lead_time(bookings, cancels))
    assert got == [
        ("<2 hours", 2, 1, 50.0, 0, 0.0, 1, 50.0),  # a negative lead is in the first bucket
        ("2-4 hours", 1, 0, 0.0, 0, 0.0, 0, 0.0),  # another worker's cancel does not match
        ("6-12 hours", 2, 2, 100.0, 0, 0.0, 1, 50.0),  # one booking, two pair rows; 4-6 is empty and absent
        ("24-48 hours", 1, 1, 100.0, 1, 100.0, 1, 100.0),
        ("48-72 hours", 1, 0, 0.0, 0, 0.0, 0, 0.0),
        (">72 hours", 3, 3, 100.0, 0, 0.0, 1, 33.33),  # exactly 72 and NULL land last
    ]


def test_gmv_at_risk_counts_completed_value_only(logs):
    shifts, _, cancels = logs
    assert rows(PF.facility_gmv_at_risk(cancels, shifts)) == [(1, 240.0, 240.0, 1)]


def test_facility_scorecard_adds_no_shows_and_lates(logs):
    shifts, _, cancels = logs
    # A late no-show counts in both columns, so the problematic rate passes 100.
    assert rows(PF.facility_scorecard(shifts, cancels)) == [("F1", 3, 1240.0, 3, 1, 3, 100.0, 133.33)]


def test_marketplace_health_keeps_fan_out(logs):
    shifts, _, cancels = logs
    # Four assigned shifts are reported as five rows because S1 pairs with two cancels.
    assert rows(PS.marketplace_health(shifts, cancels)) == [
        (6, 5, 3, 4, 1, 3, 80.0, 60.0, 1503.25, 583.25, 1240.0)
    ]


def test_weekday_rates_are_monday_first_with_null_start_first(logs):
    shifts, _, cancels = logs
    got = rows(PS.cancel_rate_by_weekday(shifts, cancels))
    assert [r[0] for r in got] == [None, "Monday", "Tuesday", "Sunday"]
    assert got[-1] == ("Sunday", 2, 2, 100.0)


def test_empty_logs_give_zero_counts_and_null_sums(spark, logs):
    shifts, bookings, cancels = logs
    none_s, none_c = shifts.limit(0), cancels.limit(0)
    health = rows(PS.marketplace_health(none_s, none_c))
    assert health == [(0, None, None, 0, None, None, None, None, None, None, None)]
    assert rows(PB.cancel_rate_by_booking_lead_time(bookings.limit(0), none_c)) == []
    assert rows(PF.facility_gmv_at_risk(none_c, none_s)) == [(0, None, None, None)]


def test_refill_after_cancel_counts_only_later_bookings_by_others(spark):
    import datetime as dt

    t0 = dt.datetime(2023, 5, 1, 8, 0)
    hour = dt.timedelta(hours=1)
    bookings = spark.createDataFrame(
        [
            ("b1", "s1", "w1", t0, 48.0),             # the cancelling worker's own booking
            ("b2", "s1", "w2", t0 + 3 * hour, 30.0),  # another worker after the cancel: the cover
            ("b3", "s2", "w1", t0 + 5 * hour, 20.0),  # s2: only the cancelling worker rebooks
            ("b4", "s3", "w2", t0 + 2 * hour, 10.0),  # s3: another worker at exactly the cancel time
            ("b5", "s4", "w3", t0 + 4 * hour, 12.0),  # s4: runner-up cover by w3
            ("b6", "s4", "w1", t0 + 6 * hour, 5.0),   # s4: latest booking is the canceller's own
        ],
        "action_id string, shift_id string, worker_id string, created_at timestamp, lead_time double",
    )
    cancels = spark.createDataFrame(
        [
            ("c1", "s1", "w1", "f", "WORKER_CANCEL", 40.0, t0 + 2 * hour),
            ("c2", "s2", "w1", "f", "WORKER_CANCEL", 40.0, t0 + 2 * hour),
            ("c3", "s3", "w1", "f", "WORKER_CANCEL", 40.0, t0 + 2 * hour),
            ("c4", "s4", "w1", "f", "WORKER_CANCEL", 30.0, t0 + 2 * hour),
            ("c5", None, "w1", "f", "WORKER_CANCEL", 30.0, t0),           # cannot be judged
            ("c6", "s1", "w1", "f", "NO_CALL_NO_SHOW", -1.0, t0),         # not a worker cancel
        ],
        "action_id string, shift_id string, worker_id string, facility_id string, action string, "
        "lead_time double, created_at timestamp",
    )
    rows = {r["notice_bucket"]: r.asDict() for r in PC.worker_rebooking_after_cancel(cancels, bookings).collect()}
    assert rows["24-48 hours"] == {
        "notice_bucket": "24-48 hours", "worker_cancels": 5, "judged_cancels": 4, "refilled": 2,
        "refill_rate": 50.0, "avg_refill_lead_hours": 21.0, "refilled_under_24h": 1,
    }
    assert set(rows) == {"24-48 hours"}


def test_net_revenue_is_rounded_once(spark):
    """A sum whose product with both rates lies just under half a cent."""
    shifts = X.shifts(spark).limit(0).union(
        spark.sql(
            "SELECT 's', 'w', 'f', timestamp_ntz'2023-05-01', 'AM', 1000004.1866D, 1.0D, true, false, timestamp_ntz'2023-05-01'"
        )
    )
    late = "SELECT 'a', 's', 'w', 'f', 'NO_CALL_NO_SHOW', 1.0D, timestamp_ntz'2023-05-01'"
    cancels = X.cancels(spark).limit(0).union(spark.sql(f"{late} UNION ALL {late}"))
    assert PF.facility_retention_value(cancels, shifts).first().net_revenue_at_risk == 41800.17


def test_seconds_end_at_59(spark):
    from pyspark.sql import functions as F

    from shiftwatch.sources.extract import parse_timestamp

    texts = spark.createDataFrame([("2023-05-01 07:00:59",), ("2023-05-01 07:00:60",)], "t string")
    assert [r[0] is None for r in texts.select(parse_timestamp(F.col("t"))).collect()] == [False, True]


def test_submitted_partition_count_is_kept(spark):
    from shiftwatch.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session().conf.get("spark.sql.shuffle.partitions") == before
