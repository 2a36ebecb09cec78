"""Facility exposure to late cancels and no-shows, value at risk and churn.

An incident is a cancel that is late (notice under 24 hours) or a no-show.
Incidents are attributed by the facility carried on the cancel event, except
where a report pairs cancels with shift rows and groups by the shift's
facility.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import incident_rows, is_late, is_ncns
from shiftwatch.functions.rates import MONEY, money, pct, shift_value
from shiftwatch.operators import outcomes as O
from shiftwatch.operators.ranking import top_k_with_shares

# Incidents at which a facility counts as affected or exposed.
MIN_INCIDENTS = 2
# Extra churn, in share of value, attributed to facilities exposed to incidents.
CHURN_PREMIUM = "0.22"
TAKE_RATE = "0.19"
TOP_N = 50


def incidents(cancels: DataFrame) -> DataFrame:
    return cancels.where(incident_rows())


def facility_incident_frequency(cancels: DataFrame, shifts: DataFrame) -> DataFrame:
    """Cancel facilities banded by incidents; each band's share of distinct posting facilities."""
    bands = B.INCIDENT_FREQUENCY
    posting = shifts.agg(F.count_distinct("facility_id")).scalar()
    grouped = (
        incidents(cancels)
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("incident_frequency", bands.label("_n"))
        .groupBy("incident_frequency")
        .agg(F.count(F.lit(1)).alias("num_facilities"))
    )
    return (
        grouped.withColumn("pct_of_all_facilities", pct("num_facilities", posting))
        .withColumn("_o", bands.order("incident_frequency"))
        .orderBy("_o")
        .drop("_o")
    )


def affected_facilities(cancels: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """Non-null cancel facilities with at least ``min_incidents`` incidents."""
    return (
        incidents(cancels)
        .where(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .where(F.col("incident_count") >= min_incidents)
    )


def completed_value(shifts: DataFrame) -> DataFrame:
    """Per shift facility, over verified rows: completed value (NULL products skipped) and rows."""
    return (
        shifts.where(F.col("verified"))
        .groupBy("facility_id")
        .agg(F.sum(shift_value()).alias("completed_gmv"), F.count(F.lit(1)).alias("completed_shifts"))
    )


def facility_retention_value(
    cancels: DataFrame, shifts: DataFrame, churn_premium: str = CHURN_PREMIUM, take_rate: str = TAKE_RATE
) -> DataFrame:
    """Per affected facility with completed work: completed value and the value and revenue at churn risk."""
    # One exact constant and few enough digits that the product keeps all of them.
    premium, revenue = F.lit(Decimal(churn_premium)), F.lit(Decimal(churn_premium) * Decimal(take_rate))
    joined = affected_facilities(cancels).join(completed_value(shifts), "facility_id", "inner")
    gmv = F.col("completed_gmv").cast("decimal(28,8)")
    return joined.select(
        "facility_id",
        "incident_count",
        money(gmv).alias("completed_gmv"),
        money(gmv * premium).alias("gmv_at_churn_risk"),
        money(gmv * revenue).alias("net_revenue_at_risk"),
    )


def facility_gmv_at_risk(cancels: DataFrame, shifts: DataFrame) -> DataFrame:
    """One row over affected facilities that completed work: count, total and mean value, completed shifts."""
    joined = affected_facilities(cancels).join(completed_value(shifts), "facility_id", "inner")
    return joined.agg(
        F.count(F.lit(1)).alias("affected_facilities"),
        money(F.sum("completed_gmv")).alias("total_gmv_at_risk"),
        money(F.avg("completed_gmv")).alias("avg_gmv_per_facility"),
        F.sum("completed_shifts").alias("total_shifts_from_affected_facilities"),
    )


def facility_scorecard(shifts: DataFrame, cancels: DataFrame, min_score: int = MIN_INCIDENTS) -> DataFrame:
    """Per shift facility with no-shows plus late cancels of at least ``min_score`` (a late no-show counts twice)."""
    base = shifts.select("shift_id", "facility_id", shift_value().alias("_value"))
    attached = O.attach_cancel_counts(base, cancels, ("shift_id",))
    # One row per shift first: it reuses the join's partitioning, and distinct counts become plain ones.
    per_shift = attached.groupBy("facility_id", "shift_id").agg(
        F.sum(F.col("_value") * F.col(O.ROWS)).alias("_gmv"),
        F.max(O.CANCELS).alias(O.CANCELS),
        *[F.sum(c).alias(c) for c in (O.NCNS, O.LATE)],
    )
    per_facility = per_shift.groupBy("facility_id").agg(
        F.count("shift_id").alias("total_shifts"),
        F.sum("_gmv").cast(MONEY).alias("_gmv"),
        F.count_if((F.col(O.CANCELS) > 0) & F.col("shift_id").isNotNull()).alias("cancellations"),
        F.sum(O.NCNS).alias("ncns_count"),
        F.sum(O.LATE).alias("late_cancel_count"),
    )
    score = F.col("ncns_count") + F.col("late_cancel_count")
    return (
        per_facility.where(score >= min_score)
        .select(
            "facility_id",
            "total_shifts",
            money("_gmv").alias("total_gmv"),
            "cancellations",
            "ncns_count",
            "late_cancel_count",
            pct("cancellations", "total_shifts").alias("cancel_rate"),
            pct(score, "total_shifts").alias("problematic_rate"),
        )
        .orderBy(score.desc(), F.asc_nulls_first("facility_id"))
    )


def top_facilities_by_incidents(cancels: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` cancel facilities with most incidents, with share and running share of all incidents."""
    per_facility = (
        incidents(cancels)
        .where(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(is_ncns()).alias("ncns_count"),
            F.count_if(is_late()).alias("late_cancel_count"),
        )
    )
    total = per_facility.agg(F.sum("incidents")).scalar()
    order = [F.desc("incidents"), F.asc("facility_id")]
    return top_k_with_shares(per_facility, order, "incidents", total, n, "pct_of_incidents")


def facility_months(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per facility and calendar month of shift starts: distinct shifts and incidents paired with its shift rows.

    Incidents are reduced to one row per shift before the join, so a
    much-cancelled shift never fans out.
    """
    per_shift = O.cancel_counts(incidents(cancels), ("shift_id",))
    return (
        shifts.where(F.col("facility_id").isNotNull() & F.col("start_ts").isNotNull())
        .select("shift_id", "facility_id", F.trunc(F.to_date("start_ts"), "month").alias("month"))
        .join(per_shift.select("shift_id", O.CANCELS), "shift_id", "left")
        .groupBy("facility_id", "month")
        .agg(
            F.count_distinct("shift_id").alias("shifts"),
            F.coalesce(F.sum(O.CANCELS), F.lit(0)).alias("incidents"),
        )
    )


def facility_month_activity(shifts: DataFrame, cancels: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """Per facility and calendar month of shift starts: shifts, incidents, exposed, churned next month.

    ``churned`` compares each facility-month with the facility's next active
    month (a window per facility over its months, a handful of rows); it is
    NULL in the last month present in the shift log.
    """
    return month_activity_of(facility_months(shifts, cancels), shifts, min_incidents)


def month_activity_of(months: DataFrame, shifts: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """The same report from ``facility_months``."""
    last_month = shifts.agg(F.max(F.trunc(F.to_date("start_ts"), "month"))).scalar()
    next_active = F.lead("month").over(Window.partitionBy("facility_id").orderBy("month"))
    churned = F.when(F.col("month") == last_month, F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_next") != F.add_months("month", 1), F.lit(True))
    )
    return (
        months.withColumn("_next", next_active)
        .select(
            "facility_id",
            "month",
            "shifts",
            "incidents",
            (F.col("incidents") >= min_incidents).alias("exposed"),
            churned.alias("churned"),
        )
        .orderBy("facility_id", "month")
    )


def facility_churn_by_exposure(activity: DataFrame) -> DataFrame:
    """Next-month churn rate of exposed versus unexposed facility-months, last month excluded."""
    return (
        activity.where(F.col("churned").isNotNull())
        .groupBy("exposed")
        .agg(F.count(F.lit(1)).alias("facility_months"), F.count_if("churned").alias("churned_months"))
        .withColumn("churn_rate", pct("churned_months", "facility_months"))
        .orderBy(F.desc("exposed"))
    )


def facility_incident_trend(shifts: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per facility and month of shift starts: incidents against the month before, and over three months.

    Shows whether a facility's exposure is rising.  The windows are ranges
    over a month number per facility, so a calendar month without shift
    starts counts as zero incidents; each facility has one row per active
    month, so a window partition stays small whatever the facility's volume.
    In the log's first month there is nothing to compare with: the comparison is NULL.
    """
    return incident_trend_of(facility_months(shifts, cancels), shifts)


def incident_trend_of(months: DataFrame, shifts: DataFrame) -> DataFrame:
    """The same report from ``facility_months``."""
    months = months.withColumn("_m", F.year("month") * 12 + F.month("month"))
    by_month = Window.partitionBy("facility_id").orderBy("_m")
    start = shifts.agg(F.min(F.trunc(F.to_date("start_ts"), "month"))).scalar()
    before = F.coalesce(F.sum("incidents").over(by_month.rangeBetween(-1, -1)), F.lit(0))
    previous = F.when(F.col("month") > start, before)
    return (
        months.withColumn("prev_month_incidents", previous)
        .select(
            "facility_id",
            "month",
            "shifts",
            "incidents",
            "prev_month_incidents",
            (F.col("incidents") - F.col("prev_month_incidents")).alias("incident_change"),
            F.sum("incidents").over(by_month.rangeBetween(-2, 0)).alias("incidents_3_months"),
            (F.col("incidents") > F.col("prev_month_incidents")).alias("rising"),
        )
    )


# Hours ahead of the start from which a shift could be booked under the rule examined.
MIN_WINDOW_HOURS = 6


def facility_booking_window_impact(
    shifts: DataFrame, bookings: DataFrame, cancels: DataFrame, hours: int = MIN_WINDOW_HOURS
) -> DataFrame:
    """Per facility, what a minimum booking window would have prevented and what it would have cost.

    Bookings under ``hours`` ahead would have been blocked.  Those that ended in an
    incident are the gain; worked shifts whose worker booked them only so late are
    the price.  Bookings are reduced to one row per shift and worker before any join.
    """
    newest = (
        shifts.where(F.col("shift_id").isNotNull() & F.col("facility_id").isNotNull())
        .groupBy("shift_id", "updated_at")
        .agg(F.min("facility_id").alias("facility_id"))
        .groupBy("shift_id")
        .agg(F.max(F.struct("updated_at", "facility_id")).alias("_newest"))
        .select("shift_id", "_newest.facility_id")
    )
    pair = ["shift_id", "worker_id"]
    booked = (
        bookings.where(F.col("shift_id").isNotNull())
        .groupBy(*pair)
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("lead_time") < hours).alias("blocked"))
    )
    problems = incidents(cancels).select(*pair).distinct().withColumn("problem", F.lit(1))
    worked = shifts.where("verified").select(*pair).distinct().withColumn("worked", F.lit(True))
    only_blocked = F.col("worked") & (F.col("blocked") == F.col("bookings"))
    problem = F.coalesce("problem", F.lit(0))
    per_shift = (
        booked.join(problems, pair, "left")
        .join(worked, pair, "left")
        .groupBy("shift_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("blocked").alias("blocked_bookings"),
            F.sum(problem * F.col("bookings")).alias("problematic_bookings"),
            F.sum(problem * F.col("blocked")).alias("problematic_blocked"),
            F.max(F.coalesce(only_blocked, F.lit(False)).cast("long")).alias("lost_shifts"),
        )
    )
    counts = ("bookings", "blocked_bookings", "problematic_bookings", "problematic_blocked", "lost_shifts")
    per_facility = per_shift.join(newest, "shift_id").groupBy("facility_id").agg(*[F.sum(c).alias(c) for c in counts])
    return per_facility.select(
        "facility_id",
        "bookings",
        "blocked_bookings",
        pct("blocked_bookings", "bookings").alias("pct_blocked"),
        "problematic_bookings",
        "problematic_blocked",
        pct("problematic_blocked", "problematic_bookings").alias("pct_problematic_blocked"),
        "lost_shifts",
    )
