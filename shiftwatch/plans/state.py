"""Current shift state, version history, export merge and event de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.flags import is_incident, is_true
from shiftwatch.operators.versions import collapse_events, latest_value, latest_version, validity_intervals
from shiftwatch.sources.extract import ingest_shift_extract
from shiftwatch.sources.schemas import SHIFT_LOG

SHIFT_COLUMNS = SHIFT_LOG.fieldNames()


def _newest_first():
    return [F.col("updated_at").isNotNull(), F.col("updated_at")]


def current_shift_state(shifts: DataFrame) -> DataFrame:
    """The latest logged version of every shift (greatest updated_at, NULL lowest)."""
    return latest_version(shifts, "shift_id", _newest_first(), SHIFT_COLUMNS)


def shift_version_history(shifts: DataFrame) -> DataFrame:
    """Every distinct version with the time it was superseded (``valid_to``) and ``is_current``."""
    versions = shifts.where(F.col("shift_id").isNotNull() & F.col("updated_at").isNotNull()).distinct()
    return validity_intervals(versions, "shift_id", "updated_at").withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def merge_shift_extract(shifts: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Newest version of every shift among log rows and typed export rows.

    At equal ``updated_at`` an export row beats a log row.  The merge is a
    per-shift max, so running it again over its own output and the same export
    returns the same rows.
    """
    log = shifts.select(*SHIFT_COLUMNS).withColumn("_source", F.lit(0))
    export = extract_rows.select(*SHIFT_COLUMNS).withColumn("_source", F.lit(1))
    candidates = log.unionByName(export)
    order = [*_newest_first(), F.col("_source")]
    return latest_version(candidates, "shift_id", order, SHIFT_COLUMNS + ["_source"]).select(*SHIFT_COLUMNS)


def upsert_shift_extract(shifts: DataFrame, raw_extract: DataFrame) -> DataFrame:
    return merge_shift_extract(shifts, ingest_shift_extract(raw_extract))


def deduplicate_events(events: DataFrame, key: str = "action_id") -> DataFrame:
    """One row per non-null event id; each column takes its greatest non-null value among copies."""
    return collapse_events(events, key)


def null_key_rows(events: DataFrame, key: str = "action_id") -> DataFrame:
    """One row: how many rows were dropped for a NULL event id."""
    return events.agg(F.count_if(F.col(key).isNull()).alias("dropped_null_key_rows"))


def shift_lifecycle(shifts: DataFrame, bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """One row per shift that any log names: what was posted, who booked it, what was cancelled.

    Every event counts once however often it was delivered; events without an id cannot be
    told apart and count one per row.  Posted values are each the newest known one.
    Joining logs row by row would multiply bookings by cancels; here each log is reduced to
    one row per shift first.
    """
    traits = ("facility_id", "start_ts", "shift_type", "charge", "shift_hours")
    unnamed = F.count_if(F.col("action_id").isNull())
    posted = (
        shifts.where("shift_id IS NOT NULL")
        .groupBy("shift_id")
        .agg(*[latest_value(c) for c in traits], F.max(is_true("verified")).alias("completed"))
        .withColumn("posted", F.lit(True))
    )
    booked = (
        bookings.where("shift_id IS NOT NULL")
        .groupBy("shift_id")
        .agg(
            (F.count_distinct("action_id") + unnamed).alias("bookings"),
            F.count_distinct("worker_id").alias("workers_booked"),
            F.min("created_at").alias("first_booked_at"),
        )
    )
    named = F.col("action_id").isNotNull()
    cancelled = (
        cancels.where("shift_id IS NOT NULL")
        .groupBy("shift_id", "action_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_incident()).alias("incidents"),
            F.max("created_at").alias("created_at"),
        )
        .groupBy("shift_id")
        .agg(
            F.sum(F.when(named, 1).otherwise(F.col("rows"))).alias("cancels"),
            F.sum(F.when(named, F.least("incidents", F.lit(1))).otherwise(F.col("incidents"))).alias("incidents"),
            F.max("created_at").alias("last_cancelled_at"),
        )
    )
    # At most three rows per shift meet here.
    parts = posted.unionByName(booked, allowMissingColumns=True).unionByName(cancelled, allowMissingColumns=True)
    whole = parts.groupBy("shift_id").agg(*[F.max(c).alias(c) for c in parts.columns if c != "shift_id"])

    def known(column: str, default):
        return F.coalesce(column, F.lit(default)).alias(column)

    return whole.select(
        "shift_id",
        known("posted", False),
        *traits,
        known("completed", False),
        known("bookings", 0),
        known("workers_booked", 0),
        "first_booked_at",
        known("cancels", 0),
        known("incidents", 0),
        "last_cancelled_at",
    )
