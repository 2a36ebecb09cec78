"""Workers' bookings and cancels along the clock: overlapping shifts and bursts of cancels.

Both questions compare each event of a worker with the events next to it in time.  A
window over a worker's events would put a pooled account in one task, so events are first
reduced to one row per worker and point or stretch of time (an aggregation that starts
before the shuffle).  The windows then run over the calendar, whose length does not
depend on how much a worker books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions.flags import incident_rows, is_incident
from shiftwatch.functions.rates import pct
from shiftwatch.operators.outcomes import keys_present
from shiftwatch.operators.versions import micros_since_epoch

PAIR_KEYS = ("shift_id", "worker_id")
MICROS_PER_HOUR = 3_600_000_000
# Cancels of one worker belong together while each follows the last within this time.
BURST_GAP_HOURS = 24


def shift_spans(shifts: DataFrame) -> DataFrame:
    """When each shift runs: start and end in microseconds, from its newest version that has both."""
    start = micros_since_epoch(F.col("start_ts"))
    length = F.round(F.col("shift_hours") * MICROS_PER_HOUR).cast("long")
    newest = F.max(F.struct("updated_at", "start_ts", "shift_hours", start.alias("start"), (start + length).alias("end")))
    timed = shifts.where(F.col("shift_id").isNotNull() & F.col("start_ts").isNotNull() & (F.col("shift_hours") > 0))
    return timed.groupBy("shift_id").agg(newest.alias("_v")).select("shift_id", "_v.start", "_v.end")


def mark_overlaps(spans: DataFrame, key: str) -> DataFrame:
    """Add ``_clash`` to rows of (``key``, start, end, n): do its ``n`` spans share time with others of the key?

    ``spans`` has one row per key and start time; ``end`` is the latest end there.  Spans
    that start together always share time.  A single span does if an earlier one is still
    running at its start, or the next one starts before its end.
    """
    by_start = Window.partitionBy(key).orderBy("start")
    still_running = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")
    next_begins = F.lead("start").over(by_start) < F.col("end")
    clash = (F.col("n") > 1) | F.coalesce(still_running, F.lit(False)) | F.coalesce(next_begins, F.lit(False))
    return spans.withColumn("_clash", clash)


def worker_overlapping_bookings(shifts: DataFrame, bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per worker, booked shifts that overlap another of theirs, and how often those end badly.

    Compares the share of overlapping booked shifts that end in a late cancel or no-show
    with that of the worker's other booked shifts.  A shift booked twice counts once.
    """
    # One pass over both logs: a pair is booked, in trouble, or both.
    marks = (
        bookings.where(keys_present(PAIR_KEYS))
        .select(*PAIR_KEYS, F.lit(True).alias("booked"), F.lit(False).alias("problem"))
        .unionByName(
            cancels.where(keys_present(PAIR_KEYS) & incident_rows()).select(
                *PAIR_KEYS, F.lit(False).alias("booked"), F.lit(True).alias("problem")
            )
        )
    )
    pairs = marks.groupBy(*PAIR_KEYS).agg(F.max("booked").alias("booked"), F.max("problem").alias("problem"))
    starts = (
        pairs.where("booked")
        .join(shift_spans(shifts), "shift_id")
        .groupBy("worker_id", "start")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("problem").alias("bad"), F.max("end").alias("end"))
    )

    def total(column: str, clash: bool):
        return F.coalesce(F.sum(F.when(F.col("_clash") == clash, F.col(column))), F.lit(0))

    counts = (
        mark_overlaps(starts, "worker_id")
        .groupBy("worker_id")
        .agg(
            F.sum("n").alias("booked_shifts"),
            total("n", True).alias("overlapping_shifts"),
            total("bad", True).alias("overlapping_problematic"),
            total("bad", False).alias("other_problematic"),
        )
    )
    return counts.select(
        "*",
        pct("overlapping_problematic", "overlapping_shifts").alias("overlapping_rate"),
        pct("other_problematic", F.col("booked_shifts") - F.col("overlapping_shifts")).alias("other_rate"),
    )


def worker_cancel_bursts(cancels: DataFrame, gap_hours: int = BURST_GAP_HOURS) -> DataFrame:
    """Runs of cancels of several shifts by one worker, each within ``gap_hours`` of the last.

    Cancels in the same stretch of ``gap_hours`` always belong together, so bursts are
    found between stretches: one begins where the last cancel before it is ``gap_hours``
    or more away.  A burst may go on for any time and hold any number of cancels.
    """
    key = ("worker_id", "shift_id", "created_at")
    gap = gap_hours * MICROS_PER_HOUR
    time = micros_since_epoch(F.col("created_at"))
    dated = cancels.where(keys_present(key)).withColumn("stretch", F.floor(time / F.lit(gap)))

    by_time = Window.partitionBy("worker_id").orderBy("stretch")
    quiet = micros_since_epoch(F.col("first")) - micros_since_epoch(F.lag("last").over(by_time))
    stretches = (
        dated.groupBy("worker_id", "stretch")
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
        .withColumn("begins", F.when(F.coalesce(quiet >= gap, F.lit(True)), F.col("first")))
        .select("worker_id", "stretch", F.last("begins", ignorenulls=True).over(by_time).alias("burst_start"))
    )
    # One row per cancel and facility named on it; the first stands for the cancel itself.
    events = (
        dated.groupBy("stretch", *key)
        .agg(F.max(is_incident()).alias("incident"), F.collect_set("facility_id").alias("named"))
        .select("*", F.posexplode_outer("named").alias("place", "facility_id"))
    )
    itself = F.coalesce(F.col("place"), F.lit(0)) == 0
    return (
        events.join(stretches, ["worker_id", "stretch"])
        .groupBy("worker_id", "burst_start")
        .agg(
            F.max("created_at").alias("burst_end"),
            F.count_if(itself).alias("cancels"),
            F.count_distinct("shift_id").alias("shifts"),
            F.count_distinct("facility_id").alias("facilities"),
            F.count_if(itself & F.col("incident")).alias("incidents"),
        )
        .where("shifts > 1")
    )
