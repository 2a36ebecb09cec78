"""Write every reliability report from one pinned view of the logs.

The input file lists are fixed first, so files arriving mid-run do not leak
into some reports and not others.  The logs are written once in buckets of
shifts, so that reports joining or counting by shift need no shuffle of their own.
The outcomes and totals that several reports share are computed once from them.
All of this lies under the checkpoint directory until the reports are written.
The logs are validated (column profiles and unresolved references) before any
report is written; the flagship report is written next, and the remaining
reports are submitted from a few threads at once so that small reports do not
leave the cluster idle between jobs.  Each report goes to its own folder
inside a new snapshot version, and the version is marked committed only after
the manifest of all reports is written, so readers never see half a snapshot.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.plans import bookings as PB
from shiftwatch.plans import cancels as PC
from shiftwatch.plans import facilities as PF
from shiftwatch.plans import profiles as PP
from shiftwatch.plans import quality as PQ
from shiftwatch.plans import shifts as PS
from shiftwatch.plans import workers as PW
from shiftwatch.session import checkpoint_root
from shiftwatch.sources.logs import Logs
from shiftwatch.sources.schemas import SCHEMAS
from shiftwatch.sources.tables import COMMIT_MARKER, VERSION_PREFIX, _fs, input_files


@dataclass(frozen=True)
class Inputs:
    """The logs and the outcome and total tables several reports share."""

    shifts: DataFrame
    bookings: DataFrame
    cancels: DataFrame
    booking_outcomes: DataFrame
    shift_outcomes: DataFrame
    booking_workers: DataFrame
    cancelling_workers: DataFrame
    facility_months: DataFrame


Report = Callable[[Inputs], DataFrame]

# Flagship first, then by subject.
REPORTS: tuple[tuple[str, Report], ...] = (
    (
        "cancel_rate_by_booking_lead_time",
        lambda t: PB.rates_by_lead(t.booking_outcomes, B.BOOKING_LEAD, "booking_lead_time_bucket"),
    ),
    ("cancel_rate_by_booking_window", lambda t: PB.rates_by_lead(t.booking_outcomes, B.BOOKING_WINDOW, "booking_window")),
    ("booking_lead_time_histogram", lambda t: PB.booking_lead_time_histogram(t.bookings)),
    ("late_cancel_origin", lambda t: PB.origin_by_lead_category(t.booking_outcomes)),
    ("late_cancel_lift", lambda t: PB.lift_by_lead_category(t.booking_outcomes)),
    ("booking_cutoff_sensitivity", lambda t: PB.cutoff_sensitivity(t.booking_outcomes)),
    ("cancel_severity_by_booking_lead", lambda t: PB.cancel_severity_by_booking_lead(t.bookings, t.cancels)),
    ("shift_profile", lambda t: PP.shift_profile(t.shifts)),
    ("booking_profile", lambda t: PP.booking_profile(t.bookings)),
    ("cancel_action_profile", lambda t: PP.cancel_action_profile(t.cancels)),
    ("shift_type_economics", lambda t: PP.shift_type_economics(t.shifts)),
    ("shift_length_economics", lambda t: PP.shift_length_economics(t.shifts)),
    ("charge_bracket_economics", lambda t: PP.charge_bracket_economics(t.shifts)),
    ("cancel_severity_mix", lambda t: PC.cancel_severity_mix(t.cancels)),
    ("cancel_lead_time_histogram", lambda t: PC.cancel_lead_time_histogram(t.cancels)),
    ("cancel_financial_impact", lambda t: PC.cancel_financial_impact(t.cancels, t.shifts)),
    ("worker_cancel_frequency", lambda t: PW.frequency_of(t.cancelling_workers)),
    ("top_cancelling_workers", lambda t: PW.top_cancelling_of(t.cancelling_workers)),
    ("worker_reliability_by_volume", lambda t: PW.reliability_by_volume_of(t.booking_workers)),
    ("worker_concentration_curve", lambda t: PW.concentration_of(t.cancelling_workers)),
    ("worker_scorecard", lambda t: PW.scorecard_of(t.booking_workers)),
    ("top_booking_workers", lambda t: PW.top_booking_of(t.booking_workers)),
    ("cancel_rate_by_shift_type", lambda t: PS.rates_by_shift_type(PS.assigned_rows(t.shift_outcomes))),
    ("cancel_rate_by_shift_length", lambda t: PS.rates_by_shift_length(PS.assigned_rows(t.shift_outcomes))),
    ("cancel_rate_by_charge", lambda t: PS.rates_by_charge(PS.assigned_rows(t.shift_outcomes))),
    ("cancel_rate_by_weekday", lambda t: PS.rates_by_weekday(PS.assigned_rows(t.shift_outcomes))),
    ("cancel_rate_by_start_hour", lambda t: PS.rates_by_start_hour(PS.assigned_rows(t.shift_outcomes))),
    (
        "cancel_rate_by_weekday_and_hour",
        lambda t: PS.rates_by_weekday_and_hour(PS.assigned_rows(t.shift_outcomes)),
    ),
    ("marketplace_health", lambda t: PS.health_of(t.shift_outcomes)),
    ("monthly_marketplace_health", lambda t: PS.monthly_health_of(t.shift_outcomes)),
    ("facility_incident_frequency", lambda t: PF.facility_incident_frequency(t.cancels, t.shifts)),
    ("facility_gmv_at_risk", lambda t: PF.facility_gmv_at_risk(t.cancels, t.shifts)),
    ("facility_scorecard", lambda t: PF.facility_scorecard(t.shifts, t.cancels)),
    ("facility_retention_value", lambda t: PF.facility_retention_value(t.cancels, t.shifts)),
    ("top_facilities_by_incidents", lambda t: PF.top_facilities_by_incidents(t.cancels)),
    ("facility_month_activity", lambda t: PF.month_activity_of(t.facility_months, t.shifts)),
    (
        "facility_churn_by_exposure",
        lambda t: PF.facility_churn_by_exposure(PF.month_activity_of(t.facility_months, t.shifts)),
    ),
    (
        "facility_booking_window_impact",
        lambda t: PF.facility_booking_window_impact(t.shifts, t.bookings, t.cancels),
    ),
    ("cancel_notice_by_worker_tenure", lambda t: PW.cancel_notice_by_worker_tenure(t.bookings, t.shifts, t.cancels)),
    ("worker_rebooking_after_cancel", lambda t: PC.worker_rebooking_after_cancel(t.cancels, t.bookings)),
    ("repeat_cancel_pairs", lambda t: PW.repeat_cancel_pairs(t.cancels, t.bookings)),
    ("lead_time_quantiles", lambda t: PB.lead_time_quantiles(t.bookings, t.cancels)),
    ("facility_incident_trend", lambda t: PF.incident_trend_of(t.facility_months, t.shifts)),
)


# Bytes of log files that one bucket of the shared tables stands for: few enough to sort in memory.
BUCKET_BYTES = 32 << 20


def bucket_count(spark: SparkSession, logs: Logs) -> int:
    """Buckets for the logs' size, and at least one for every core."""
    size = sum(f[1] for df in (logs.shifts, logs.bookings, logs.cancels) for f in input_files(spark, df))
    return max(spark.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES))


def logs_by_shift(logs: Logs, work_dir: str, buckets: int) -> Logs:
    """The three logs written in buckets of shifts.

    Most reports join or count by shift, or by shift and worker.  Rows of one shift lie
    in the same bucket of every log, so none of these reports shuffles the logs again.
    """
    return Logs(
        shifts=_written(logs.shifts, f"{work_dir}/shifts", buckets),
        bookings=_written(logs.bookings, f"{work_dir}/bookings", buckets),
        cancels=_written(logs.cancels, f"{work_dir}/cancels", buckets),
        extract=logs.extract,
    )


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Joins by shift and worker planned within use buckets of shifts as they are.

    By default Spark shuffles both sides again unless they are partitioned by every key of the join.
    """
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def report_inputs(logs: Logs, work_dir: str | None = None, buckets: int | None = None) -> Inputs:
    """The logs with the shared tables: outcomes per booking and per shift row, and totals per worker and facility.

    The outcome tables feed thirteen reports, the totals nine.  With ``work_dir`` each is
    computed once and written there as Parquet, then read back: the reports
    scan only the columns they use, adaptive execution sees real sizes, and the
    written table cuts the lineage, so a lost executor costs a re-read, not a
    re-join of the logs.  Without it the tables stay lazy plans.
    """
    booking_outcomes = PB.booking_outcome_counts(logs.bookings, logs.cancels)
    shift_outcomes = PS.shift_outcome_rows(logs.shifts, logs.cancels)
    booking_workers = PW.worker_outcomes(logs.bookings, logs.cancels)
    cancelling_workers = PW.cancels_per_worker(logs.cancels)
    facility_months = PF.facility_months(logs.shifts, logs.cancels)
    if work_dir is not None:
        buckets = buckets or bucket_count(logs.shifts.sparkSession, logs)
        shift_outcomes = _written(shift_outcomes, f"{work_dir}/shift_outcomes", buckets)
        # These reports read no ids of shifts.
        booking_outcomes = _written(booking_outcomes.drop(*PB.PAIR_KEYS), f"{work_dir}/booking_outcomes")
        booking_workers = _written(booking_workers, f"{work_dir}/booking_workers")
        cancelling_workers = _written(cancelling_workers, f"{work_dir}/cancelling_workers")
        facility_months = _written(facility_months, f"{work_dir}/facility_months")
    return Inputs(
        shifts=logs.shifts,
        bookings=logs.bookings,
        cancels=logs.cancels,
        booking_outcomes=booking_outcomes,
        shift_outcomes=shift_outcomes,
        booking_workers=booking_workers,
        cancelling_workers=cancelling_workers,
        facility_months=facility_months,
    )


def _written(df: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """``df`` written to ``path`` and read back, in ``buckets`` of shifts if given."""
    spark = df.sparkSession
    if buckets is None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)
    table = f"shift_buckets_{uuid.uuid4().hex}"
    # One task per bucket: otherwise every task writes a file into each bucket.
    dealt = df.repartition(buckets, "shift_id").write.mode("overwrite").bucketBy(buckets, "shift_id").sortBy("shift_id")
    dealt.option("compression", "zstd").option("path", path).saveAsTable(table, format="parquet")
    back = spark.table(table)
    # Only the name goes: the files stay, and the frame knows where they are and how they are bucketed.
    spark.sql(f"DROP TABLE {table}")
    return back


def shared_work_dir(spark: SparkSession, base: str) -> str:
    """Folder for a snapshot's shared intermediate tables, under the session's checkpoint directory."""
    name = hashlib.sha1(base.encode("utf-8")).hexdigest()[:16]
    return "/".join([checkpoint_root(spark).rstrip("/"), "snapshot_inputs", name])


def pin(df: DataFrame, table: str) -> DataFrame:
    """Re-read exactly the files ``df`` reads now."""
    files = [unquote(f) for f in df.inputFiles()]
    schema = SCHEMAS[table]
    if not files:
        return df
    return df.sparkSession.read.schema(schema).parquet(*files).select(*schema.fieldNames())


# Reports written at the same time after the flagship.
CONCURRENT_REPORTS = 4


def _require_rows(spark: SparkSession, quality_report: str) -> None:
    """Stop the run if validation found a log without any rows: its reports would mislead."""
    rows = spark.read.parquet(quality_report).groupBy("table_name").agg(F.max("row_count").alias("n"))
    empty = [r["table_name"] for r in rows.where("coalesce(n, 0) = 0").collect()]
    if empty:
        raise ValueError(f"no rows in {', '.join(sorted(empty))}; no report was written")


def write_snapshot(spark: SparkSession, logs: Logs, root: str, stamp: str) -> DataFrame:
    """Validate, write every report under ``root/version-<stamp>`` and commit it; return the manifest."""
    pinned = Logs(
        shifts=pin(logs.shifts, "shift_log"),
        bookings=pin(logs.bookings, "booking_log"),
        cancels=pin(logs.cancels, "cancel_log"),
        extract=logs.extract,
    )
    base = f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}"

    def write(position: int, kind: str, name: str, df: DataFrame) -> tuple:
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        return (position, kind, name, path, spark.read.parquet(path).count())

    work_dir = shared_work_dir(spark, base)
    try:
        with joins_within_buckets(spark):
            buckets = bucket_count(spark, pinned)
            dealt = logs_by_shift(pinned, work_dir, buckets)
            tables = {"shift_log": dealt.shifts, "booking_log": dealt.bookings, "cancel_log": dealt.cancels}
            written = [
                write(1, "validation", "data_quality_report", PQ.data_quality_report(tables)),
                write(2, "validation", "orphan_events", PQ.orphan_events(dealt.shifts, dealt.bookings, dealt.cancels)),
            ]
            _require_rows(spark, f"{base}/data_quality_report")
            inputs = report_inputs(dealt, work_dir, buckets)
            reports = [(len(written) + i, "report", name, build(inputs)) for i, (name, build) in enumerate(REPORTS, 1)]
            # The flagship first, the rest concurrently.
            written.append(write(*reports[0]))
            with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
                written += pool.map(lambda report: write(*report), reports[1:])
    finally:
        # The shared intermediates were made by this run; nothing else reads them.
        work, work_fs = _fs(spark, work_dir)
        work_fs.delete(work, True)
    manifest = spark.createDataFrame(
        written, "position int, kind string, report string, path string, row_count long"
    )
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{base}/_manifest")
    marker, fs = _fs(spark, f"{base}/{COMMIT_MARKER}")
    fs.create(marker, True).close()
    return spark.read.parquet(f"{base}/_manifest").orderBy("position")

