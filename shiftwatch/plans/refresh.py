"""The marketplace health summary kept up to date from each new delivery of log rows.

A cancel may name a shift that was delivered long ago, so a summary of the new rows alone
is not enough.  What later refreshes need is kept per shift, as counts and sums.  A refresh
looks up the shifts that its delivery names, works out how much each of them changes the
summary, and adds that to the last one.  Earlier deliveries are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwatch.functions.flags import is_incident, is_late, is_ncns, is_true
from shiftwatch.functions.rates import MONEY, money, pct, shift_value
from shiftwatch.streaming import sinks

DATE = "refresh_date"
# Per shift: its logged rows by kind, their value, and how many of them have one; its cancels by kind.
COUNTS = ("rows", "assigned", "verified", "valued", "completed_known", "cancels", "ncns", "late", "incidents")
VALUES = ("value", "completed_value")
_WIDE = "decimal(28,8)"


def _increments(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    """What each day's delivery adds to each shift; rows without a shift id stay apart under NULL."""
    value = F.coalesce(shift_value(), F.lit(0)).cast(MONEY)
    has_value, verified = shift_value().isNotNull(), is_true("verified")
    posted = {
        "rows": F.lit(True),
        "assigned": F.col("worker_id").isNotNull(),
        "verified": verified,
        "valued": has_value,
        "completed_known": ~verified | has_value,
    }
    # A cancel without a shift id can match no shift, but its day is refreshed all the same.
    named = F.col("shift_id").isNotNull()
    dropped = {"cancels": named, "ncns": named & is_ncns(), "late": named & is_late(), "incidents": named & is_incident()}
    new = shifts.select(
        "shift_id", DATE, *[c.cast("long").alias(n) for n, c in posted.items()],
        value.alias("value"), F.when(verified, value).otherwise(0).cast(MONEY).alias("completed_value"),
    ).unionByName(cancels.select("shift_id", DATE, *[c.cast("long").alias(n) for n, c in dropped.items()]), allowMissingColumns=True)
    return new.groupBy("shift_id", DATE).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in VALUES],
    )


def _summary_of(of: dict[str, Column]) -> dict[str, Column]:
    """What a shift with these counts adds to the summary: each of its rows is paired with each of its cancels."""
    cancelled = of["cancels"] > 0
    times = F.greatest(of["cancels"], F.lit(1))

    def priced(value: Column, n: Column) -> Column:
        return (value.cast(_WIDE) * n.cast("decimal(10,0)")).cast(MONEY)

    return {
        "rows": of["rows"],
        "posted": (F.col("shift_id").isNotNull() & (of["rows"] > 0)).cast("long"),
        "assigned": of["assigned"] * times,
        "completed": of["verified"] * times,
        "cancelled": (cancelled & (of["rows"] > 0)).cast("long"),
        "ncns": of["rows"] * of["ncns"],
        "late": of["rows"] * of["late"],
        "incidents": of["rows"] * of["incidents"],
        "total_known": of["valued"],
        "completed_known": of["completed_known"],
        "cancelled_known": F.when(cancelled, of["valued"]).otherwise(of["rows"]),
        "total_value": priced(of["value"], times),
        "completed_value": priced(of["completed_value"], times),
        "cancelled_value": priced(of["value"], of["cancels"]),
    }


def refresh_marketplace_health(
    spark: SparkSession, out: str, number: int, shifts: DataFrame, cancels: DataFrame
) -> DataFrame:
    """Add delivery ``number`` to the summaries under ``out``; return its days' summaries.

    ``shifts`` and ``cancels`` hold the new rows of the logs with their ``refresh_date``.  A
    delivery may cover several days, as the first one does, which loads the history; days
    must not go back.  Deliveries are numbered from 0 in order.  Sending one again replaces
    what it wrote, so a refresh that was stopped half-way is simply repeated.
    """
    state, days = f"{out.rstrip('/')}/shifts", f"{out.rstrip('/')}/days"
    new = _increments(shifts, cancels)
    known = sinks.read_changelog(spark, state, ["shift_id"], before=number, start_before=number)
    if known is not None:
        named = new.select(F.col("shift_id").alias("named")).distinct()
        known = known.join(named, F.col("shift_id").eqNullSafe(F.col("named")), "left_semi")
        new = new.unionByName(known.withColumn(DATE, F.lit(None).cast("date")))

    measures = (*COUNTS, *VALUES)
    by_day = Window.partitionBy("shift_id").orderBy(F.asc_nulls_first(DATE))
    so_far = new.select("shift_id", DATE, *[F.sum(c).over(by_day).cast(new.schema[c].dataType).alias(c) for c in measures])
    newest = F.max_by(F.struct(*measures), F.coalesce(DATE, F.lit("0001-01-01").cast("date")))
    sinks.write_changes(so_far.groupBy("shift_id").agg(newest.alias("s")).select("shift_id", "s.*"), state, number, ["shift_id"])

    after = _summary_of({c: F.col(c) for c in measures})
    before = _summary_of({c: F.coalesce(F.lag(c).over(by_day), F.lit(0)) for c in measures})
    changes = so_far.select(DATE, *[(after[c] - before[c]).alias(c) for c in after]).where(F.col(DATE).isNotNull())
    totals = changes.groupBy(DATE).agg(*[F.sum(c).alias(c) for c in after])
    last = sinks.previous_snapshot(spark, days, number)
    if last is not None:
        totals = totals.unionByName(last.orderBy(F.desc(DATE)).limit(1).withColumn(DATE, F.lit(None).cast("date")))
    # One row per day of the delivery.
    running = Window.orderBy(F.asc_nulls_first(DATE))
    kinds = {c: MONEY if c.endswith("_value") else "long" for c in after}
    summed = totals.select(DATE, *[F.sum(c).over(running).cast(k).alias(c) for c, k in kinds.items()])
    sinks.write_batch(summed.where(F.col(DATE).isNotNull()).coalesce(1), days, number)
    return _reported(spark.read.parquet(sinks.batch_dir(days, number)))


def _reported(days: DataFrame) -> DataFrame:
    """The summary's columns from its running totals; before any shift row only the distinct counts are known."""

    def known(value: Column, when: str = "rows") -> Column:
        return F.when(F.col(when) > 0, value)

    assigned = known(F.col("assigned"))
    return days.select(
        DATE,
        F.col("posted").alias("total_shifts_posted"),
        assigned.alias("shifts_assigned"),
        known(F.col("completed")).alias("shifts_completed"),
        F.col("cancelled").alias("shifts_canceled"),
        known(F.col("ncns")).alias("ncns_count"),
        known(F.col("late")).alias("late_cancels"),
        pct("cancelled", assigned).alias("overall_cancel_rate"),
        pct("incidents", assigned).alias("problematic_cancel_rate"),
        known(money("total_value"), "total_known").alias("total_gsv"),
        known(money("completed_value"), "completed_known").alias("completed_gsv"),
        known(money("cancelled_value"), "cancelled_known").alias("canceled_gsv"),
    )


def read_marketplace_health(spark: SparkSession, out: str) -> DataFrame:
    """The summary as it stood on every day refreshed so far."""
    days = f"{out.rstrip('/')}/days"
    return _reported(spark.read.parquet(*[sinks.batch_dir(days, n) for n in sinks.committed_batches(spark, days)]))
