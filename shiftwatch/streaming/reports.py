"""Reliability reports kept current while the logs stream in.

Every query reads its logs with the file stream source, keeps its progress in
a checkpoint and writes through the batch-keyed sinks of
``shiftwatch.streaming.sinks``, so a stop and restart neither loses nor
double counts a row.  No watermark drops anything: late rows count in full,
and state is kept per key (bucket, day, worker, facility, shift), which grows
with the key population, not with the rows.

Each ``start_*`` function starts a query and returns it; the matching
``read_*`` function reads the latest published result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import is_incident, is_late, is_ncns
from shiftwatch.operators.distribution import with_share
from shiftwatch.session import disk_backed_state
from shiftwatch.sources.schemas import SHIFT_LOG
from shiftwatch.streaming import sinks
from shiftwatch.streaming.sources import read_log_stream


def _start(
    frame: DataFrame,
    mode: str,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with disk_backed_state(frame.sparkSession):
        return writer.start()


# Booking lead-time histogram


def start_booking_lead_histogram(
    spark: SparkSession, bookings_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    bands = B.BOOKING_LEAD_FINE
    name = "booking_lead_time_bucket"
    counts = (
        read_log_stream(spark, bookings_path, "booking_log", max_files)
        .groupBy(bands.label("lead_time").alias(name))
        .agg(F.count(F.lit(1)).alias("num_bookings"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = with_share(batch, "num_bookings", "pct_of_bookings").select(name, "num_bookings", "pct_of_bookings")
        sinks.write_batch(out, output, batch_id)

    return _start(counts, "complete", publish, checkpoint, "booking_lead_histogram", available_now, interval)


def read_booking_lead_histogram(spark: SparkSession, output: str) -> DataFrame:
    bands = B.BOOKING_LEAD_FINE
    snap = sinks.read_snapshot(spark, output)
    return snap.withColumn("_o", bands.order("booking_lead_time_bucket")).orderBy("_o").drop("_o")


# Cancel severity mix


def start_cancel_severity_mix(
    spark: SparkSession, cancels_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    counts = (
        read_log_stream(spark, cancels_path, "cancel_log", max_files)
        .groupBy(B.severity().alias("cancel_cat"))
        .agg(F.count(F.lit(1)).alias("cancel_count"), F.sum(F.col("lead_time").cast("decimal(38,12)")).alias("_sum"), F.count("lead_time").alias("_n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        means = batch.withColumn(
            "avg_lead_time", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).cast("decimal(38,12)").cast("double")
        )
        out = with_share(means, "cancel_count", "pct_of_cancels").select(
            "cancel_cat", "cancel_count", "pct_of_cancels", "avg_lead_time"
        )
        sinks.write_batch(out, output, batch_id)

    return _start(counts, "complete", publish, checkpoint, "cancel_severity_mix", available_now, interval)


def read_cancel_severity_mix(spark: SparkSession, output: str) -> DataFrame:
    snap = sinks.read_snapshot(spark, output)
    return snap.withColumn("_o", B.severity_order("cancel_cat")).orderBy("_o").drop("_o")


# Daily cancel counts


def start_daily_cancel_counts(
    spark: SparkSession, cancels_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    counts = (
        read_log_stream(spark, cancels_path, "cancel_log", max_files)
        .groupBy(F.to_date("created_at").alias("event_date"), F.col("action"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_incident()).alias("late_or_no_show"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_changes(batch, output, batch_id, ["event_date", "action"])

    return _start(counts, "update", publish, checkpoint, "daily_cancel_counts", available_now, interval)


def read_daily_cancel_counts(spark: SparkSession, output: str) -> DataFrame:
    rows = sinks.read_changelog(spark, output, ["event_date", "action"])
    return rows.orderBy(F.asc_nulls_first("event_date"), F.asc_nulls_first("action"))


# Per-worker cancel counts


def start_worker_cancel_counts(
    spark: SparkSession, cancels_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    counts = (
        read_log_stream(spark, cancels_path, "cancel_log", max_files)
        .groupBy("worker_id")
        .agg(
            F.count(F.lit(1)).alias("total_cancels"),
            F.count_if(is_ncns()).alias("ncns_count"),
            F.count_if(is_late()).alias("late_cancel_count"),
            F.max("created_at").alias("last_cancel_at"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_changes(batch, output, batch_id, ["worker_id"])

    return _start(counts, "update", publish, checkpoint, "worker_cancel_counts", available_now, interval)


def read_worker_cancel_counts(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_changelog(spark, output, ["worker_id"])


# Facility incident alerts


def start_facility_incident_alerts(
    spark: SparkSession, cancels_path: str, checkpoint: str, output: str,
    min_incidents: int = 2, max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Per facility incident counts; an alert is raised once, in the batch where a facility first qualifies."""
    counts = (
        read_log_stream(spark, cancels_path, "cancel_log", max_files)
        .where(is_incident() & F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(is_ncns()).alias("ncns_count"),
            F.count_if(is_late()).alias("late_cancel_count"),
            F.max("created_at").alias("last_incident_at"),
        )
    )
    counts_path = f"{output.rstrip('/')}/counts"
    raised_path = f"{output.rstrip('/')}/raised"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        qualifying = batch.where(F.col("incidents") >= min_incidents)
        earlier = sinks.read_changelog(batch.sparkSession, raised_path, ["facility_id"], before=batch_id)
        new = qualifying if earlier is None else qualifying.join(earlier.select("facility_id"), "facility_id", "left_anti")
        raised = new.withColumn("raised_in_batch", F.lit(batch_id).cast("long"))
        sinks.write_changes(raised, raised_path, batch_id, ["facility_id"])
        sinks.write_changes(batch, counts_path, batch_id, ["facility_id"])
        batch.unpersist()

    return _start(counts, "update", publish, checkpoint, "facility_incident_alerts", available_now, interval)


def read_facility_incident_alerts(spark: SparkSession, output: str, min_incidents: int = 2) -> DataFrame:
    """Current counts of every facility that has been alerted."""
    counts = sinks.read_changelog(spark, f"{output.rstrip('/')}/counts", ["facility_id"])
    return counts.where(F.col("incidents") >= min_incidents).orderBy(F.desc("incidents"), "facility_id")


def read_raised_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alert log: one row per facility, as it stood when its alert was raised."""
    return sinks.read_changelog(spark, f"{output.rstrip('/')}/raised", ["facility_id"])


# Current shift state


def start_shift_state(
    spark: SparkSession, shifts_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Upsert the newest version of every shift; an older version arriving late never wins."""
    cols = SHIFT_LOG.fieldNames()
    rest = [c for c in cols if c != "shift_id"]
    ranked = F.struct(
        F.col("updated_at").isNotNull().alias("_o0"), F.col("updated_at").alias("_o1"), *[F.col(c) for c in rest]
    )
    best = (
        read_log_stream(spark, shifts_path, "shift_log", max_files)
        .where(F.col("shift_id").isNotNull())
        .groupBy("shift_id")
        .agg(F.max(ranked).alias("_best"))
        .select("shift_id", *[F.col(f"_best.{c}").alias(c) for c in rest])
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_changes(batch, output, batch_id, ["shift_id"])

    return _start(best, "update", publish, checkpoint, "shift_state", available_now, interval)


def read_shift_state(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_changelog(spark, output, ["shift_id"])


__all__ = [n for n in dir() if n.startswith(("start_", "read_"))]
