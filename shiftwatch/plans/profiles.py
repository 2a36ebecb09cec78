"""Profiles of the raw logs and per-segment shift economics.

Profiles set row counts beside distinct-key counts, which exposes repeated
rows and multiple versions of a shift.  Approximate variants use HyperLogLog
sketches (Apache DataSketches, built into Spark): each task builds a sketch of
fixed size, sketches merge exactly, and the estimate's relative standard error
is about 1.04 / sqrt(2 ** lg_k), 0.8% at the default ``lg_k`` of 14.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import is_true
from shiftwatch.functions.rates import mean, money, round2, shift_value

# log2 of the number of HyperLogLog buckets of the approximate distinct counts.
SKETCH_LG_K = 14


def _count_true(c: str) -> Column:
    # sum, not count_if: an empty table gives NULL, as a SQL SUM does.
    return F.sum(F.when(is_true(c), F.lit(1)).otherwise(F.lit(0))).cast("long")


def _profile(df: DataFrame, totals: Sequence[Column], distinct: Mapping[str, str], approx: bool) -> DataFrame:
    """One row: ``totals`` of ``df``, and the number of values of each column that ``distinct`` names.

    Exact counts take each column on its own: counting several at once would shuffle every row once per column.
    """
    if approx:
        estimates = {
            name: F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), SKETCH_LG_K)) for name, c in distinct.items()
        }
        return df.agg(*totals, *[F.coalesce(e, F.lit(0)).cast("long").alias(name) for name, e in estimates.items()])
    counts = {name: df.select(c).distinct().agg(F.count(c)).scalar() for name, c in distinct.items()}
    return df.agg(*totals).withColumns(counts)


def shift_profile(shifts: DataFrame, approx: bool = False) -> DataFrame:
    """One row: rows, distinct shifts, workers and facilities, start range, verified and deleted rows."""
    totals = [
        F.count(F.lit(1)).alias("total_shifts"),
        F.min("start_ts").alias("earliest_shift"),
        F.max("start_ts").alias("latest_shift"),
        _count_true("verified").alias("verified_shifts"),
        _count_true("deleted").alias("deleted_shifts"),
    ]
    distinct = {"unique_shifts": "shift_id", "unique_hcps": "worker_id", "unique_facilities": "facility_id"}
    return _profile(shifts, totals, distinct, approx).select(
        "total_shifts",
        *distinct,
        "earliest_shift",
        "latest_shift",
        "verified_shifts",
        "deleted_shifts",
    )


def booking_profile(bookings: DataFrame, approx: bool = False) -> DataFrame:
    """One row: rows, distinct events, shifts and workers, and the booking time range."""
    totals = [
        F.count(F.lit(1)).alias("total_bookings"),
        F.min("created_at").alias("earliest_booking"),
        F.max("created_at").alias("latest_booking"),
    ]
    distinct = {"unique_actions": "action_id", "unique_shifts_booked": "shift_id", "unique_hcps_booking": "worker_id"}
    return _profile(bookings, totals, distinct, approx).select(
        "total_bookings", *distinct, "earliest_booking", "latest_booking"
    )


def cancel_action_profile(cancels: DataFrame) -> DataFrame:
    """Per cancel action as stored: events, mean notice, distinct workers and facilities."""
    return (
        cancels.groupBy("action")
        .agg(
            F.count(F.lit(1)).alias("cancel_count"),
            round2(mean("lead_time")).alias("avg_lead_time_hours"),
            F.count_distinct("worker_id").alias("unique_hcps"),
            F.count_distinct("facility_id").alias("unique_facilities_affected"),
        )
        .orderBy(F.desc("cancel_count"), F.asc_nulls_first("action"))
    )


def shift_economics(shifts: DataFrame, segment: Column, name: str, order: Column | None = None) -> DataFrame:
    """Per segment: rows and mean charge, hours and shift value, each rounded to cents."""
    grouped = (
        shifts.withColumn(name, segment)
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("shift_count"),
            round2(mean("charge")).alias("avg_charge_rate"),
            round2(mean("shift_hours")).alias("avg_shift_hours"),
            money(F.avg(shift_value())).alias("avg_shift_revenue"),
        )
    )
    if order is None:
        return grouped.orderBy(F.desc("shift_count"), F.asc_nulls_first(name))
    return grouped.withColumn("_order", order).orderBy("_order").drop("_order")


def shift_type_economics(shifts: DataFrame) -> DataFrame:
    return shift_economics(shifts, F.col("shift_type"), "shift_type")


def shift_length_economics(shifts: DataFrame) -> DataFrame:
    return shift_economics(
        shifts, B.SHIFT_LENGTH.label("shift_hours"), "shift_length", B.SHIFT_LENGTH.order("shift_length")
    )


def charge_bracket_economics(shifts: DataFrame) -> DataFrame:
    return shift_economics(
        shifts, B.CHARGE_BRACKET.label("charge"), "charge_bracket", B.CHARGE_BRACKET.order("charge_bracket")
    )
