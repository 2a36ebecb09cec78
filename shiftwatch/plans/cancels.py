"""Reports over the cancel log: severity mix, notice histogram, value at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import worker_cancel_rows
from shiftwatch.functions.rates import MONEY, mean, money, pct, round2, shift_value
from shiftwatch.operators.distribution import histogram

# Share of a shift's value the marketplace keeps.
TAKE_RATE = "0.19"


def cancel_severity_mix(cancels: DataFrame) -> DataFrame:
    """Per severity class: cancels, share of all cancels and unrounded mean notice."""
    return histogram(
        cancels,
        B.severity(),
        B.severity_order("cancel_cat"),
        "cancel_cat",
        "cancel_count",
        "pct_of_cancels",
        extra=[mean("lead_time").cast("double").alias("avg_lead_time")],
    ).select("cancel_cat", "cancel_count", "pct_of_cancels", "avg_lead_time")


def cancel_lead_time_histogram(cancels: DataFrame) -> DataFrame:
    """Worker cancels only, per notice bucket: count and share of worker cancels."""
    return histogram(
        cancels.where(worker_cancel_rows()),
        B.CANCEL_NOTICE.label("lead_time"),
        B.CANCEL_NOTICE.order("lead_time_bucket"),
        "lead_time_bucket",
        "cancellations",
        "pct_of_total",
    )


def cancel_financial_impact(cancels: DataFrame, shifts: DataFrame, take_rate: str = TAKE_RATE) -> DataFrame:
    """Per cancel action: cancels priced by every logged row of their shift.

    Both sides are reduced per key before the join (cancels per shift and
    action, value totals per shift), so neither a much-cancelled shift nor a
    much-logged one skews the join; pair counts are products of the two.
    """
    priced = (
        shifts.where(F.col("shift_id").isNotNull())
        .withColumn("_value", shift_value())
        .groupBy("shift_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("_value").alias("_valued"),
            F.sum("_value").alias("_value"),
        )
    )
    per_action = (
        cancels.where(F.col("shift_id").isNotNull())
        .groupBy("shift_id", "action")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    paired = per_action.join(priced, "shift_id", "inner")
    total = F.sum(F.col("_k") * F.col("_value")).cast(MONEY)
    valued = F.sum(F.col("_k") * F.col("_valued"))
    return (
        paired.groupBy("action")
        .agg(
            F.sum(F.col("_k") * F.col("_rows")).alias("cancel_count"),
            total.alias("_total"),
            valued.alias("_valued"),
        )
        .select(
            "action",
            "cancel_count",
            money(F.when(F.col("_valued") > 0, F.col("_total") / F.col("_valued"))).alias("avg_shift_value"),
            money(F.col("_total")).alias("total_gsv_at_risk"),
            money(F.col("_total") * F.lit(take_rate).cast("decimal(10,4)")).alias("estimated_net_revenue_at_risk"),
        )
        .orderBy(F.desc("cancel_count"), F.asc_nulls_first("action"))
    )


def latest_bookings_per_shift(bookings: DataFrame) -> DataFrame:
    """Per shift: its latest booking, and its latest booking by a worker other than that one's.

    Each is a struct of (created_at, lead_time, worker_id); among bookings made
    at the same time the larger lead time wins.  Built from one row per shift
    and worker (a partial aggregation), so a much-booked shift never gathers
    its raw rows in one task.  Bookings without a shift, worker or time are
    left out.
    """
    per_worker = (
        bookings.where(F.col("shift_id").isNotNull() & F.col("worker_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("shift_id", "worker_id")
        .agg(F.max(F.struct("created_at", "lead_time", "worker_id")).alias("_last"))
    )
    first = per_worker.groupBy("shift_id").agg(F.max("_last").alias("latest"))
    second = (
        per_worker.join(first, "shift_id")
        .where(F.col("worker_id") != F.col("latest.worker_id"))
        .groupBy("shift_id")
        .agg(F.max("_last").alias("runner_up"))
    )
    return first.join(second, "shift_id", "left")


def worker_rebooking_after_cancel(cancels: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per notice band of worker cancels: how many were refilled by another worker, and how close to the start.

    A cancel counts as refilled when the shift's latest booking by any worker
    other than the cancelling one was made after the cancel; that booking is
    the cover, and its lead time says how long before the start it came.
    Cancels without a shift, worker or time cannot be judged: they count in
    ``worker_cancels`` but not in ``judged_cancels``, the rate's denominator.
    """
    latest = latest_bookings_per_shift(bookings)
    worker_cancels = cancels.where(worker_cancel_rows()).select("shift_id", "worker_id", "created_at", "lead_time")
    joined = worker_cancels.join(latest, "shift_id", "left")
    cover = F.when(F.col("latest.worker_id") != F.col("worker_id"), F.col("latest")).otherwise(F.col("runner_up"))
    judged = F.col("shift_id").isNotNull() & F.col("worker_id").isNotNull() & F.col("created_at").isNotNull()
    flagged = joined.select(
        B.CANCEL_NOTICE.label("lead_time").alias("notice_bucket"),
        judged.alias("_judged"),
        F.coalesce(judged & (cover["created_at"] > F.col("created_at")), F.lit(False)).alias("_refilled"),
        cover["lead_time"].alias("_cover_lead"),
    )
    refill_lead = F.when(F.col("_refilled"), F.col("_cover_lead"))
    grouped = flagged.groupBy("notice_bucket").agg(
        F.count(F.lit(1)).alias("worker_cancels"),
        F.count_if("_judged").alias("judged_cancels"),
        F.count_if("_refilled").alias("refilled"),
        round2(mean(refill_lead)).alias("avg_refill_lead_hours"),
        F.count_if(F.col("_refilled") & (F.col("_cover_lead") < 24)).alias("refilled_under_24h"),
    )
    return (
        grouped.select(
            "notice_bucket",
            "worker_cancels",
            "judged_cancels",
            "refilled",
            pct("refilled", "judged_cancels").alias("refill_rate"),
            "avg_refill_lead_hours",
            "refilled_under_24h",
        )
        .withColumn("_o", B.CANCEL_NOTICE.order("notice_bucket"))
        .orderBy("_o")
        .drop("_o")
    )
