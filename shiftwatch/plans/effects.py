"""Does booking at short notice itself lead to late cancels and no-shows?

The plain rates compare unlike bookings: other shifts, other workers, and early bookings
that had more time to fall through.  These reports hold such differences equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import WORKER_CANCEL, incident_rows, is_ncns
from shiftwatch.functions.rates import pct, ratio
from shiftwatch.operators.outcomes import keys_present
from shiftwatch.operators.versions import latest_value
from shiftwatch.plans.bookings import CUTOFFS, PAIR_KEYS

# Hours ahead of the start under which a booking is a last-minute one.
LAST_MINUTE_HOURS = 6
# What can be held equal, as columns of the bookings; 'all' and 'none' come on top.
CONTROLS = ("shift_type", "shift_length", "charge", "weekday", "start_hour", "worker")
# Sums of fractions are taken over decimals, so they do not depend on the order of rows.
_SUM = "decimal(38,18)"


def controlled_bookings(shifts: DataFrame, bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Each booking of a logged shift with the ``CONTROLS``, ``last_minute`` and ``problematic``."""
    known = (
        shifts.where("shift_id IS NOT NULL")
        .groupBy("shift_id")
        .agg(*[latest_value(c) for c in ("shift_type", "shift_hours", "charge", "start_ts")])
        .select(
            "shift_id",
            "shift_type",
            B.SHIFT_LENGTH.label("shift_hours").alias("shift_length"),
            B.CHARGE_BRACKET.label("charge").alias("charge"),
            F.weekday("start_ts").alias("weekday"),
            F.hour("start_ts").alias("start_hour"),
        )
    )
    # Repeated bookings stay as counts; one row per shift and worker is joined.
    last_minute = F.col("lead_time") < LAST_MINUTE_HOURS
    booked = (
        bookings.where("shift_id IS NOT NULL")
        .groupBy(*PAIR_KEYS)
        .agg(F.count_if(last_minute).alias("n"), F.count_if(~F.coalesce(last_minute, F.lit(False))).alias("m"))
    )
    problems = (
        cancels.where(keys_present(PAIR_KEYS) & incident_rows()).select(*PAIR_KEYS).distinct().withColumn("bad", F.lit(1))
    )
    bad = F.coalesce("bad", F.lit(0))
    return (
        booked.join(problems, list(PAIR_KEYS), "left")
        .join(known, "shift_id")
        .select(*CONTROLS[:-1], F.col("worker_id").alias("worker"), "n", "m", (bad * F.col("n")).alias("a"), (bad * F.col("m")).alias("b"))
    )


def pooled_risk_ratio(strata: DataFrame, by: str) -> DataFrame:
    """Mantel-Haenszel risk ratio per ``by`` over strata of ``n`` exposed rows, ``a`` of them cases, and ``m`` others, ``b`` cases."""
    size = F.col("n") + F.col("m")
    exposed = F.sum((F.col("a") * F.col("m") / size).cast(_SUM)).cast("double")
    others = F.sum((F.col("b") * F.col("n") / size).cast(_SUM)).cast("double")
    return strata.groupBy(by).agg(
        F.count(F.lit(1)).alias("strata"), F.when(others > 0, exposed / others).alias("risk_ratio")
    )


def last_minute_effect_by_control(shifts: DataFrame, bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """How much likelier last-minute bookings are to fail, with one trait or all traits held equal.

    A ratio that stays above 1 within every kind of stratum is not explained by those
    traits.  All groupings come from one pass: bookings are first counted per combination
    of traits, and each coarser grouping adds up those counts.
    """
    counts = [F.sum(c).alias(c) for c in ("n", "m", "a", "b")]
    finest = controlled_bookings(shifts, bookings, cancels).groupBy(*CONTROLS).agg(*counts)
    groupings = {"none": [], **{c: [c] for c in CONTROLS}, "all": list(CONTROLS)}
    # Spark numbers a grouping by the bits of the columns it leaves out, first column highest.
    bits = {c: 1 << (len(CONTROLS) - 1 - i) for i, c in enumerate(CONTROLS)}
    number = {sum(bits[c] for c in CONTROLS if c not in kept): name for name, kept in groupings.items()}
    control = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    strata = (
        finest.groupingSets([[F.col(c) for c in kept] for kept in groupings.values()], *CONTROLS)
        .agg(F.grouping_id().cast("int").alias("grouping"), *counts)
        .withColumn("control", control[F.col("grouping")])
    )
    every = shifts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(g) for g in groupings])).alias("control"))
    return every.join(pooled_risk_ratio(strata, "control"), "control", "left").select(
        "control", F.coalesce("strata", F.lit(0)).alias("strata"), "risk_ratio"
    )


def standing_booking_failure(bookings: DataFrame, cancels: DataFrame, cutoffs: Sequence[float] = CUTOFFS) -> DataFrame:
    """Last-minute bookings against earlier ones that still stood at the same hour before the shift.

    An early booking has more time to fall through.  At each cutoff, bookings made later
    are compared with those made earlier and not cancelled by then: both have the same
    time left to fail.  A booked shift counts once, from its worker's first booking.
    """
    booked = bookings.where(keys_present(PAIR_KEYS)).groupBy(*PAIR_KEYS).agg(F.max("lead_time").alias("lead"))
    dropped = (
        cancels.where(keys_present(PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(is_ncns()).alias("no_show"),
            F.max(F.when(~is_ncns(), F.col("lead_time"))).alias("first_drop"),
            F.min("lead_time").alias("last_drop"),
        )
    )
    joined = booked.where("lead IS NOT NULL").join(dropped, list(PAIR_KEYS), "left")
    counts = []
    for i, h in enumerate(cutoffs):
        last_minute = F.col("lead") < h
        standing = (F.col("lead") >= h) & F.coalesce(F.col("first_drop") < h, F.lit(True))
        failed = F.coalesce(F.col("no_show"), F.lit(False)) | F.coalesce(F.col("last_drop") < h, F.lit(False))
        conditions = {"s": standing, "sf": standing & failed, "l": last_minute, "lf": last_minute & failed}
        counts += [F.count_if(c).alias(f"{name}{i}") for name, c in conditions.items()]
    rows = [
        F.struct(
            F.lit(float(h)).alias("cutoff_hours"),
            F.col(f"s{i}").alias("standing"),
            F.col(f"sf{i}").alias("standing_failed"),
            F.col(f"l{i}").alias("last_minute"),
            F.col(f"lf{i}").alias("last_minute_failed"),
        )
        for i, h in enumerate(cutoffs)
    ]
    wide = "decimal(38,0)"
    return (
        joined.agg(*counts)
        .select(F.inline(F.array(*rows)))
        .select(
            "cutoff_hours",
            "standing",
            "standing_failed",
            pct("standing_failed", "standing").alias("standing_failure_rate"),
            "last_minute",
            "last_minute_failed",
            pct("last_minute_failed", "last_minute").alias("last_minute_failure_rate"),
            ratio(
                F.col("last_minute_failed").cast(wide) * F.col("standing"),
                F.col("standing_failed").cast(wide) * F.col("last_minute"),
            ).alias("rate_ratio"),
        )
    )


def _whole_hours(lead_time: Column) -> Column:
    return F.greatest(F.floor(lead_time), F.lit(0)).cast("long")


def booking_survival_curve(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Chance that a booking standing some hours before the shift holds until the start (Kaplan-Meier).

    Bookings join the count when they are made and leave it when the worker drops out, or
    when someone else cancels: such a booking tells nothing about later hours.  One row
    per hour in which workers dropped out; only the bookings per hour are ever sorted.
    """
    booked = (
        bookings.where(keys_present([*PAIR_KEYS, "lead_time"]))
        .groupBy(*PAIR_KEYS)
        .agg(_whole_hours(F.max("lead_time")).alias("entered"))
    )
    hour = F.when(is_ncns(), F.lit(0)).otherwise(_whole_hours(F.col("lead_time")))
    fails = is_ncns() | F.coalesce(F.col("action") == WORKER_CANCEL, F.lit(False))
    # Hours are whole, so a pair has few distinct ones however often it is cancelled.
    ends = (
        cancels.where(keys_present(PAIR_KEYS) & (is_ncns() | F.col("lead_time").isNotNull()))
        .groupBy(*PAIR_KEYS)
        .agg(F.collect_set(F.struct(hour.alias("hour"), fails.alias("failed"))).alias("ends"))
    )
    end = F.array_max(F.filter("ends", lambda e: e["hour"] <= F.col("entered")))

    def step(hour: Column, **counts) -> Column:
        return F.struct(hour.alias("hour"), *[F.coalesce(c, F.lit(False)).cast("int").alias(n) for n, c in counts.items()])

    yes, no = F.lit(True), F.lit(False)
    per_hour = (
        booked.join(ends, list(PAIR_KEYS), "left")
        .select("entered", end.alias("end"))
        .select(
            F.inline(
                F.array(
                    step(F.col("entered"), made=yes, gone=no, failed=no),
                    step(F.col("end.hour"), made=no, gone=yes, failed=F.col("end.failed")),
                )
            )
        )
        .where("hour IS NOT NULL")
        .groupBy("hour")
        .agg(*[F.sum(c).alias(c) for c in ("made", "gone", "failed")])
    )
    later = Window.orderBy(F.desc("hour"))
    standing = F.sum("made").over(later) - F.sum("gone").over(later) + F.col("gone")
    holds = F.product(1 - F.col("failed") / F.col("standing"))
    return (
        per_hour.withColumn("standing", standing)
        .where("failed > 0")
        .select(
            F.col("hour").alias("hours_before_start"),
            "standing",
            "failed",
            holds.over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)).alias("hold_probability"),
        )
    )
