"""Booking lead time against cancellation outcomes.

A booking is paired with every cancel of the same shift and worker, with no
time condition; repeats on either side multiply rows.  All pair counts are
derived from per-(shift, worker) cancel counts (see ``operators.outcomes``), so
the join is one booking row to at most one count row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import incident_rows
from shiftwatch.functions.rates import pct, ratio
from shiftwatch.operators import outcomes as O
from shiftwatch.operators.distribution import histogram, with_share

PAIR_KEYS = ("shift_id", "worker_id")
# Minimum booking windows (hours) whose effect the cutoff report measures.
CUTOFFS = (2.0, 4.0, 6.0, 12.0, 24.0)
# Quantiles reported for lead times.
QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def booking_lead_time_histogram(bookings: DataFrame) -> DataFrame:
    """Per lead-time bucket: bookings and share of all bookings."""
    return histogram(
        bookings,
        B.BOOKING_LEAD_FINE.label("lead_time"),
        B.BOOKING_LEAD_FINE.order("booking_lead_time_bucket"),
        "booking_lead_time_bucket",
        "num_bookings",
        "pct_of_bookings",
    )


def booking_outcome_counts(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Each booking's lead time with the cancel counts of its shift and worker.

    The common input of the lead-time reports: one row per booking row, so
    computing it once and sharing it (as the snapshot runner does) saves a
    scan and a join of the booking log per report.
    """
    return O.attach_cancel_counts(bookings.select(*PAIR_KEYS, "lead_time"), cancels, PAIR_KEYS)


def rates_by_lead(outcomes: DataFrame, bands: B.Bands, name: str) -> DataFrame:
    """Per lead-time band of ``outcomes``: paired rows and the count and rate of cancels, no-shows and late cancels."""
    total = F.col("total_bookings")
    return (
        outcomes.withColumn(name, bands.label("lead_time"))
        .groupBy(name)
        .agg(
            F.sum(O.ROWS).alias("total_bookings"),
            F.sum(O.CANCELS).alias("total_cancels"),
            F.sum(O.NCNS).alias("ncns_count"),
            F.sum(O.LATE).alias("late_cancels"),
        )
        .select(
            name,
            "total_bookings",
            "total_cancels",
            pct("total_cancels", total).alias("cancel_rate"),
            "ncns_count",
            pct("ncns_count", total).alias("ncns_rate"),
            "late_cancels",
            pct("late_cancels", total).alias("late_cancel_rate"),
        )
        .withColumn("_order", bands.order(name))
        .orderBy("_order")
        .drop("_order")
    )


def cancel_rate_by_booking_lead_time(
    bookings: DataFrame, cancels: DataFrame, bands: B.Bands = B.BOOKING_LEAD
) -> DataFrame:
    """Per booking lead-time bucket: paired rows and the count and rate of cancels, no-shows and late cancels."""
    return rates_by_lead(booking_outcome_counts(bookings, cancels), bands, "booking_lead_time_bucket")


def cancel_rate_by_booking_window(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """The same rates over the coarse booking windows of the headline table."""
    return rates_by_lead(booking_outcome_counts(bookings, cancels), B.BOOKING_WINDOW, "booking_window")


def late_cancel_origin(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Late or no-show cancels matched to bookings, per booking lead category.

    On its own the report needs only the incident cancels: they are filtered
    at the scan and counted per pair before an inner join with the bookings.
    """
    problem = O.cancel_counts(cancels.where(incident_rows()), PAIR_KEYS)
    matched = bookings.select(*PAIR_KEYS, "lead_time").join(problem, list(PAIR_KEYS), "inner")
    return _origin(matched.select("lead_time", F.col(O.CANCELS).alias("_k")))


def origin_by_lead_category(outcomes: DataFrame) -> DataFrame:
    """The same report from shared booking outcome counts; categories without incidents are left out."""
    matched = outcomes.where(F.col(O.INCIDENTS) > 0).select("lead_time", F.col(O.INCIDENTS).alias("_k"))
    return _origin(matched)


def _origin(matched: DataFrame) -> DataFrame:
    """Per lead category of ``matched`` (lead_time, ``_k`` incident cancels): count and share."""
    cat = B.BOOKING_LEAD_CATEGORY
    grouped = (
        matched.withColumn("booking_lead_time_category", cat.label("lead_time"))
        .groupBy("booking_lead_time_category")
        .agg(F.sum("_k").alias("late_cancel_count"))
    )
    return (
        with_share(grouped, "late_cancel_count", "pct_of_late_cancels")
        .withColumn("_order", cat.order("booking_lead_time_category"))
        .orderBy("_order")
        .drop("_order")
    )


def _flag_bookings(outcomes: DataFrame) -> DataFrame:
    """Bookings with ``_problem`` (some matching cancel is an incident) and ``_matched`` (any matching cancel)."""
    return outcomes.select(
        "lead_time",
        (F.col(O.INCIDENTS) > 0).alias("_problem"),
        (F.col(O.CANCELS) > 0).alias("_matched"),
    )


def late_cancel_lift(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per lead category: share of bookings, share of problematic bookings, and their ratio."""
    return lift_by_lead_category(booking_outcome_counts(bookings, cancels))


def lift_by_lead_category(outcomes: DataFrame) -> DataFrame:
    """Per lead category of ``outcomes``: shares of bookings and of problematic bookings, and their ratio."""
    cat = B.BOOKING_LEAD_CATEGORY
    name = "booking_lead_time_category"
    grouped = (
        _flag_bookings(outcomes)
        .withColumn(name, cat.label("lead_time"))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if("_problem").alias("problematic_bookings"))
    )
    everything = Window.partitionBy()
    all_b = F.sum("bookings").over(everything)
    all_p = F.sum("problematic_bookings").over(everything)
    return (
        grouped.withColumn("_all_b", all_b)
        .withColumn("_all_p", all_p)
        .select(
            name,
            "bookings",
            "problematic_bookings",
            pct("bookings", "_all_b").alias("pct_of_bookings"),
            pct("problematic_bookings", "_all_p").alias("pct_of_problematic"),
            # (p / P) / (b / B) = p * B / (P * b), exact.
            ratio(
                F.col("problematic_bookings").cast("decimal(38,0)") * F.col("_all_b"),
                F.col("_all_p").cast("decimal(38,0)") * F.col("bookings"),
            ).alias("lift"),
            cat.order(name).alias("_order"),
        )
        .orderBy("_order")
        .drop("_order")
    )


def booking_cutoff_sensitivity(
    bookings: DataFrame, cancels: DataFrame, cutoffs: Sequence[float] = CUTOFFS
) -> DataFrame:
    """Per minimum booking window: bookings it would block, and problematic and uncancelled ones among them."""
    return cutoff_sensitivity(booking_outcome_counts(bookings, cancels), cutoffs)


def cutoff_sensitivity(outcomes: DataFrame, cutoffs: Sequence[float] = CUTOFFS) -> DataFrame:
    """Per cutoff, from ``outcomes``.

    One pass over the bookings computes every cutoff's counts side by side;
    ``inline`` then turns them into one row per cutoff.
    """
    flagged = _flag_bookings(outcomes)
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_if("_problem").alias("_all_p")]
    for i, c in enumerate(cutoffs):
        blocked = F.col("lead_time").isNotNull() & (F.col("lead_time") < F.lit(float(c)))
        aggs += [
            F.count_if(blocked).alias(f"_b{i}"),
            F.count_if(blocked & F.col("_problem")).alias(f"_p{i}"),
            F.count_if(blocked & ~F.col("_matched")).alias(f"_u{i}"),
        ]
    totals = flagged.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(c)).alias("cutoff_hours"),
                F.col(f"_b{i}").alias("blocked_bookings"),
                F.col(f"_p{i}").alias("problematic_blocked"),
                F.col(f"_u{i}").alias("uncancelled_blocked"),
            )
            for i, c in enumerate(cutoffs)
        ]
    )
    per_cutoff = totals.select("_all", "_all_p", F.inline(rows))
    return per_cutoff.select(
        "cutoff_hours",
        "blocked_bookings",
        pct("blocked_bookings", "_all").alias("pct_blocked"),
        pct(F.col("_all") - F.col("blocked_bookings"), "_all").alias("pct_preserved"),
        "problematic_blocked",
        pct("problematic_blocked", "_all_p").alias("pct_problematic_blocked"),
        "uncancelled_blocked",
    ).orderBy("cutoff_hours")


def cancel_severity_by_booking_lead(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Matched cancels cross-tabulated by booking lead bucket and cancel severity class."""
    per_class = (
        cancels.where(O.keys_present(PAIR_KEYS))
        .withColumn("cancel_cat", B.severity())
        .groupBy(*PAIR_KEYS, "cancel_cat")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    matched = bookings.select(*PAIR_KEYS, "lead_time").join(per_class, list(PAIR_KEYS), "inner")
    grouped = (
        matched.withColumn("booking_lead_time_bucket", B.BOOKING_LEAD.label("lead_time"))
        .groupBy("booking_lead_time_bucket", "cancel_cat")
        .agg(F.sum("_k").alias("pairs"))
    )
    return (
        with_share(grouped, "pairs", "pct_of_pairs")
        .withColumn("_o1", B.BOOKING_LEAD.order("booking_lead_time_bucket"))
        .withColumn("_o2", B.severity_order("cancel_cat"))
        .orderBy("_o1", "_o2")
        .drop("_o1", "_o2")
    )


def booking_outcomes(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Every booking paired with every cancel of its shift and worker (fan-out kept).

    This is the one report whose rows are the pairs themselves.  Adaptive
    execution splits a skewed pair key across tasks (skew-join handling).
    """
    right = cancels.where(O.keys_present(PAIR_KEYS)).select(
        *PAIR_KEYS,
        F.col("action").alias("cancel_action"),
        F.col("lead_time").alias("cancel_lead_time"),
        F.lit(1).alias("was_canceled"),
    )
    left = bookings.select("action_id", *PAIR_KEYS, F.col("lead_time").alias("booking_lead_time"))
    return left.join(right, list(PAIR_KEYS), "left").select(
        "action_id",
        "shift_id",
        "worker_id",
        "booking_lead_time",
        "cancel_action",
        "cancel_lead_time",
        F.coalesce(F.col("was_canceled"), F.lit(0)).alias("was_canceled"),
    )


def lead_time_quantiles(bookings: DataFrame, cancels: DataFrame, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Approximate lead-time quantiles of bookings and of cancel notice.

    ``percentile_approx`` keeps a mergeable summary per task and returns
    elements of the data, never interpolated values.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])

    def one(df: DataFrame, source: str) -> DataFrame:
        summary = df.where(F.col("lead_time").isNotNull()).agg(
            F.percentile_approx("lead_time", qs, QUANTILE_ACCURACY).alias("_v"),
            F.count(F.lit(1)).alias("_n"),
        )
        return summary.where(F.col("_n") > 0).select(
            F.lit(source).alias("source"),
            F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value"))),
        )

    return one(bookings, "booking").unionByName(one(cancels, "cancel")).orderBy("source", "quantile")
