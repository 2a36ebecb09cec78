"""Validation of the inputs: column profiles, unresolved references, lead-time audit."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.operators import outcomes as O
from shiftwatch.operators.versions import micros_since_epoch
from shiftwatch.plans.state import current_shift_state

# Allowed gap, in hours, between a supplied lead time and the one derived from timestamps.
LEAD_TIME_TOLERANCE = 0.01
_MICROS_PER_HOUR = 3_600_000_000.0


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, NULLs and distinct non-null values; plus a '*' row of distinct whole rows.

    Each column is counted by its own values first, from a scan of that column alone.
    """

    def profile(column: str, keys: list[str], missing) -> DataFrame:
        values = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        return values.agg(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).alias("null_count"),
            F.count_if(~missing).alias("distinct_count"),
        )

    parts = [profile(c, [c], F.col(c).isNull()) for c in df.columns]
    return reduce(DataFrame.unionByName, [*parts, profile("*", df.columns, F.lit(False))])


def data_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of every input table, stacked."""
    out = None
    for name, df in tables.items():
        prof = column_profile(name, df)
        out = prof if out is None else out.unionByName(prof)
    return out


def _check(name: str, checked: DataFrame, failing) -> DataFrame:
    return checked.agg(
        F.lit(name).alias("check_name"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(failing).alias("rows_failing"),
    )


def orphan_events(shifts: DataFrame, bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Event rows whose references do not resolve, one row per check."""
    known_shifts = shifts.where(F.col("shift_id").isNotNull()).select("shift_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    booked_pairs = (
        bookings.where(O.keys_present(["shift_id", "worker_id"]))
        .select("shift_id", "worker_id")
        .distinct()
        .withColumn("_booked", F.lit(True))
    )
    shift_facilities = (
        shifts.where(F.col("shift_id").isNotNull() & F.col("facility_id").isNotNull())
        .select("shift_id", "facility_id")
        .distinct()
        .withColumn("_same_facility", F.lit(True))
    )
    b = bookings.where(F.col("shift_id").isNotNull()).select("shift_id").join(known_shifts, "shift_id", "left")
    c = cancels.where(F.col("shift_id").isNotNull()).select("shift_id").join(known_shifts, "shift_id", "left")
    cb = (
        cancels.where(O.keys_present(["shift_id", "worker_id"]))
        .select("shift_id", "worker_id")
        .join(booked_pairs, ["shift_id", "worker_id"], "left")
    )
    cf = (
        cancels.where(O.keys_present(["shift_id", "facility_id"]))
        .select("shift_id", "facility_id")
        .join(known_shifts, "shift_id", "left")
        .join(shift_facilities, ["shift_id", "facility_id"], "left")
    )
    return (
        _check("booking_shift_unknown", b, F.col("_known").isNull())
        .unionByName(_check("cancel_shift_unknown", c, F.col("_known").isNull()))
        .unionByName(_check("cancel_without_booking", cb, F.col("_booked").isNull()))
        .unionByName(
            _check("cancel_facility_mismatch", cf, F.col("_known").isNotNull() & F.col("_same_facility").isNull())
        )
    )


def booking_lead_time_audit(bookings: DataFrame, shifts: DataFrame, tolerance: float = LEAD_TIME_TOLERANCE) -> DataFrame:
    """Bookings whose supplied lead time differs from the hours between booking and the shift's current start."""
    starts = current_shift_state(shifts).select("shift_id", F.col("start_ts").alias("_start"))
    derived = (micros_since_epoch(F.col("_start")) - micros_since_epoch(F.col("created_at"))) / F.lit(
        _MICROS_PER_HOUR
    )
    return (
        bookings.where(
            F.col("shift_id").isNotNull() & F.col("lead_time").isNotNull() & F.col("created_at").isNotNull()
        )
        .select("action_id", "shift_id", "created_at", "lead_time")
        .join(starts.where(F.col("_start").isNotNull()), "shift_id", "inner")
        .withColumn("derived_lead_time", derived)
        .withColumn("difference", F.col("lead_time") - F.col("derived_lead_time"))
        .where(F.abs(F.col("difference")) > F.lit(tolerance))
        .select("action_id", "shift_id", "created_at", "lead_time", "derived_lead_time", "difference")
    )
