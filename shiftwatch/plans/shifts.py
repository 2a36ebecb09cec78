"""Cancellation rates of shifts by segment, and the marketplace health summary.

Shift rows are paired with every cancel of the same shift_id (the canceller
need not be the assigned worker); versions and repeats of a shift all count.
Pair counts come from per-shift cancel counts joined one to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import is_true
from shiftwatch.functions.rates import MONEY, money, pct, shift_value
from shiftwatch.operators import outcomes as O

SHIFT_KEY = ("shift_id",)
# Weekday names in report order, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_name(ts: Column) -> Column:
    """English weekday name of a wall-clock timestamp."""
    return F.date_format(ts, "EEEE")


def weekday_order(ts: Column) -> Column:
    """0 for Monday to 6 for Sunday (``dayofweek`` counts from Sunday = 1)."""
    return F.pmod(F.dayofweek(ts) + F.lit(5), F.lit(7))


def assigned_shift_outcomes(shifts: DataFrame, cancels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assigned shift rows (non-null worker) with their per-shift cancel counts."""
    assigned = shifts.where(F.col("worker_id").isNotNull()).select("shift_id", *columns)
    return O.attach_cancel_counts(assigned, cancels, SHIFT_KEY)


def _segment_rates(
    attached: DataFrame, segment: Sequence[Column], names: Sequence[str], ncns=False, late=False
) -> DataFrame:
    aggs = [F.sum(O.ROWS).alias("total_shifts"), F.sum(O.CANCELS).alias("cancellations")]
    if ncns:
        aggs.append(F.sum(O.NCNS).alias("ncns_count"))
    if late:
        aggs.append(F.sum(O.LATE).alias("_late"))
    grouped = attached.select(*[s.alias(n) for s, n in zip(segment, names)], O.ROWS, O.CANCELS, O.NCNS, O.LATE)
    out = grouped.groupBy(*names).agg(*aggs)
    cols = [*names, "total_shifts", "cancellations", pct("cancellations", "total_shifts").alias("cancel_rate")]
    if ncns:
        cols += ["ncns_count", pct("ncns_count", "total_shifts").alias("ncns_rate")]
    if late:
        cols.append(pct("_late", "total_shifts").alias("late_cancel_rate"))
    return out.select(*cols)


def cancel_rate_by_shift_type(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    return rates_by_shift_type(assigned_shift_outcomes(shifts, cancels, ["shift_type"]))


def cancel_rate_by_shift_length(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    return rates_by_shift_length(assigned_shift_outcomes(shifts, cancels, ["shift_hours"]))


def cancel_rate_by_charge(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    return rates_by_charge(assigned_shift_outcomes(shifts, cancels, ["charge"]))


def cancel_rate_by_weekday(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    return rates_by_weekday(assigned_shift_outcomes(shifts, cancels, ["start_ts"]))


def cancel_rate_by_start_hour(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    return rates_by_start_hour(assigned_shift_outcomes(shifts, cancels, ["start_ts"]))


def cancel_rate_by_weekday_and_hour(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    return rates_by_weekday_and_hour(assigned_shift_outcomes(shifts, cancels, ["start_ts"]))


# The segment reports over assigned shift rows that already carry their
# shift's cancel counts (``assigned_shift_outcomes``, or the assigned rows of
# ``shift_outcome_rows``).


def rates_by_shift_type(assigned: DataFrame) -> DataFrame:
    return _segment_rates(assigned, [F.col("shift_type")], ["shift_type"], ncns=True).orderBy(
        F.desc("cancel_rate"), F.asc_nulls_first("shift_type")
    )


def rates_by_shift_length(assigned: DataFrame) -> DataFrame:
    bands = B.SHIFT_LENGTH
    out = _segment_rates(assigned, [bands.label("shift_hours")], ["shift_length"], late=True)
    return out.withColumn("_o", bands.order("shift_length")).orderBy("_o").drop("_o")


def rates_by_charge(assigned: DataFrame) -> DataFrame:
    bands = B.CHARGE_BRACKET
    out = _segment_rates(assigned, [bands.label("charge")], ["charge_bracket"])
    return out.withColumn("_o", bands.order("charge_bracket")).orderBy("_o").drop("_o")


def rates_by_weekday(assigned: DataFrame) -> DataFrame:
    """Per weekday of the start, Monday to Sunday; a NULL start forms a NULL group, listed first."""
    start = F.col("start_ts")
    out = _segment_rates(assigned, [weekday_name(start), weekday_order(start)], ["day_of_week", "_o"])
    return out.orderBy(F.asc_nulls_first("_o")).drop("_o")


def rates_by_start_hour(assigned: DataFrame) -> DataFrame:
    out = _segment_rates(assigned, [F.hour("start_ts")], ["start_hour"])
    return out.orderBy(F.asc_nulls_first("start_hour"))


def rates_by_weekday_and_hour(assigned: DataFrame) -> DataFrame:
    start = F.col("start_ts")
    out = _segment_rates(
        assigned,
        [weekday_name(start), F.hour(start), weekday_order(start)],
        ["day_of_week", "start_hour", "_o"],
    )
    return out.orderBy(F.asc_nulls_first("_o"), F.asc_nulls_first("start_hour")).drop("_o")


def _health_totals(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The health report's totals per ``keys``.

    One row per shift comes first: it reuses the partitioning by shift, and distinct counts become plain ones.
    """
    rows = F.col(O.ROWS)
    value = F.col("_value")
    assigned = F.col("worker_id").isNotNull()
    verified = is_true("verified")
    zero = F.lit(0)
    sums = {
        "shifts_assigned": F.when(assigned, rows).otherwise(zero),
        "shifts_completed": F.when(verified, rows).otherwise(zero),
        "ncns_count": F.col(O.NCNS),
        "late_cancels": F.col(O.LATE),
        "_problematic": F.col(O.INCIDENTS),
    }
    amounts = {
        "_total_gsv": value * rows,
        "_completed_gsv": F.when(verified, value * rows),
        "_canceled_gsv": F.when(F.col(O.CANCELS) > 0, value * F.col(O.CANCELS)),
    }
    per_shift = outcomes.groupBy(*keys, "shift_id").agg(
        F.max(O.CANCELS).alias(O.CANCELS), *[F.sum(c).alias(name) for name, c in (sums | amounts).items()]
    )
    return per_shift.groupBy(*keys).agg(
        F.count("shift_id").alias("total_shifts_posted"),
        F.count_if((F.col(O.CANCELS) > 0) & F.col("shift_id").isNotNull()).alias("shifts_canceled"),
        *[F.sum(name).alias(name) for name in sums],
        *[F.sum(name).cast(MONEY).alias(name) for name in amounts],
    )


def _health_columns(keys: Sequence[str]) -> list[Column]:
    assigned = F.col("shifts_assigned")
    return [
        *[F.col(k) for k in keys],
        "total_shifts_posted",
        "shifts_assigned",
        "shifts_completed",
        "shifts_canceled",
        "ncns_count",
        "late_cancels",
        pct("shifts_canceled", assigned).alias("overall_cancel_rate"),
        pct("_problematic", assigned).alias("problematic_cancel_rate"),
        money("_total_gsv").alias("total_gsv"),
        money("_completed_gsv").alias("completed_gsv"),
        money("_canceled_gsv").alias("canceled_gsv"),
    ]


def _health_rows(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    base = shifts.select("shift_id", "worker_id", "verified", "start_ts", shift_value().alias("_value"))
    return O.attach_cancel_counts(base, cancels, SHIFT_KEY)


def shift_outcome_rows(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    """Every shift row with the columns of the segment and health reports and its shift's cancel counts.

    Computed once, it feeds all of them: the health reports read every row,
    the segment reports the assigned ones.
    """
    base = shifts.select(
        "shift_id",
        "worker_id",
        "verified",
        "start_ts",
        "shift_type",
        "shift_hours",
        "charge",
        shift_value().alias("_value"),
    )
    return O.attach_cancel_counts(base, cancels, SHIFT_KEY)


def assigned_rows(outcomes: DataFrame) -> DataFrame:
    """The assigned shift rows (non-null worker) of ``shift_outcome_rows``."""
    return outcomes.where(F.col("worker_id").isNotNull())


def marketplace_health(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    """One row: posted, assigned, completed and cancelled shifts, no-shows, late cancels, rates and value."""
    return health_of(_health_rows(shifts, cancels))


def monthly_marketplace_health(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    """The health summary per calendar month of shift start (NULL start: NULL month)."""
    return monthly_health_of(_health_rows(shifts, cancels))


def health_of(rows: DataFrame) -> DataFrame:
    """The one-row health summary of shift rows carrying their cancel counts and ``_value``."""
    return _health_totals(rows, []).select(*_health_columns([]))


def monthly_health_of(rows: DataFrame) -> DataFrame:
    """The health summary per calendar month of shift start of such rows."""
    rows = rows.withColumn("month", F.trunc(F.to_date("start_ts"), "month"))
    return _health_totals(rows, ["month"]).select(*_health_columns(["month"])).orderBy(F.asc_nulls_first("month"))
