"""Join-shaped summaries maintained incrementally with stream-to-stream joins.

The flagship lead-time rates pair every booking with every cancel of the same
shift and worker, and the health summary pairs every shift row with every
cancel of the shift; either side may arrive first, or much later.  A row
paired with ``c`` cancels stands for ``max(c, 1)`` rows, which splits into
three terms that each grow only by appending:

    max(c, 1) = 1 (the row itself) + c (its pairs) - [c >= 1] (it is matched)

* the row itself: every row, counted once when it arrives;
* its pairs: a stream-to-stream inner join with the cancels, which emits
  every pair exactly once, in the batch where the later side arrives;
* matched: an inner join with the first cancel of each key
  (``dropDuplicates``), which emits every row with at least one cancel once.

Distinct counts work the same way with ``dropDuplicates``.  The three streams
are unioned into signed per-bucket deltas, all in the JVM, and the batch sink
adds them to the previous snapshot, keyed by batch id, so a replayed batch
rewrites the same snapshot.  Join and dedup state is kept per key without a
watermark, since a cancel may follow its booking by any amount of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftwatch.functions import buckets as B
from shiftwatch.functions.flags import is_incident, is_late, is_ncns, is_true
from shiftwatch.functions.rates import MONEY, money, pct
from shiftwatch.operators.outcomes import keys_present
from shiftwatch.session import disk_backed_state
from shiftwatch.streaming import sinks
from shiftwatch.streaming.sources import read_log_stream

PAIR_KEYS = ["shift_id", "worker_id"]
LEAD_BANDS = B.BOOKING_LEAD


def _bucket_index(c: str) -> Column:
    expr = None
    for i, (bound, _) in enumerate(LEAD_BANDS.rules):
        cond = F.col(c) < F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(LEAD_BANDS.rules)))


def _totals_path(output: str) -> str:
    return f"{output.rstrip('/')}/totals"


def _summary_path(output: str) -> str:
    return f"{output.rstrip('/')}/summary"


def _add_to_snapshot(spark: SparkSession, path: str, batch_id: int, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Previous snapshot plus this batch's deltas, written as the snapshot of ``batch_id``."""
    prev = sinks.previous_snapshot(spark, path, batch_id)
    combined = delta if prev is None else prev.unionByName(delta)
    measures = [c for c in delta.columns if c not in keys]
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(delta.schema[c].dataType).alias(c) for c in measures]
    summed = combined.groupBy(*keys).agg(*sums) if keys else combined.agg(*sums)
    sinks.write_batch(summed.coalesce(1), path, batch_id)
    return spark.read.parquet(sinks.batch_dir(path, batch_id))


def _start(frame: DataFrame, handler, checkpoint: str, name: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("append")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with disk_backed_state(frame.sparkSession):
        return writer.start()


# Cancellation rates by booking lead time

_PAIR_MEASURES = ("bookings", "pairs", "ncns", "late", "matched")


def _signed(bucket: Column, **values) -> list[Column]:
    return [bucket.alias("bucket")] + [
        (values.get(m, F.lit(0))).cast("long").alias(m) for m in _PAIR_MEASURES
    ]


def pair_deltas(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Signed per-bucket deltas of bookings, pairs and matched bookings (works on streams and tables)."""
    bookings = bookings.select(*PAIR_KEYS, _bucket_index("lead_time").alias("_bucket"))
    keyed = bookings.where(keys_present(PAIR_KEYS))
    cancels = cancels.where(keys_present(PAIR_KEYS)).select(
        *PAIR_KEYS, is_ncns().cast("long").alias("_ncns"), is_late().cast("long").alias("_late")
    )
    first_cancel = cancels.dropDuplicates(PAIR_KEYS).select(*PAIR_KEYS)
    one = F.lit(1)
    own = bookings.select(*_signed(F.col("_bucket"), bookings=one))
    pairs = keyed.join(cancels, PAIR_KEYS).select(
        *_signed(F.col("_bucket"), pairs=one, ncns=F.col("_ncns"), late=F.col("_late"))
    )
    matched = keyed.join(first_cancel, PAIR_KEYS).select(*_signed(F.col("_bucket"), matched=one))
    return own.unionByName(pairs).unionByName(matched)


def publish_lead_time_rates(totals: DataFrame) -> DataFrame:
    """The report's rows from per-bucket totals."""
    label = None
    for i, text in enumerate(LEAD_BANDS.labels):
        cond = F.col("bucket") == F.lit(i)
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    rows = F.col("bookings") + F.col("pairs") - F.col("matched")
    return (
        totals.withColumn("total_bookings", rows)
        .where(F.col("total_bookings") > 0)
        .orderBy("bucket")
        .select(
            label.alias("booking_lead_time_bucket"),
            "total_bookings",
            F.col("pairs").alias("total_cancels"),
            pct("pairs", "total_bookings").alias("cancel_rate"),
            F.col("ncns").alias("ncns_count"),
            pct("ncns", "total_bookings").alias("ncns_rate"),
            F.col("late").alias("late_cancels"),
            pct("late", "total_bookings").alias("late_cancel_rate"),
        )
    )


def start_cancel_rate_by_booking_lead(
    spark: SparkSession, bookings_path: str, cancels_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    deltas = pair_deltas(
        read_log_stream(spark, bookings_path, "booking_log", max_files),
        read_log_stream(spark, cancels_path, "cancel_log", max_files),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_bucket = batch.groupBy("bucket").agg(*[F.sum(m).alias(m) for m in _PAIR_MEASURES])
        totals = _add_to_snapshot(batch.sparkSession, _totals_path(output), batch_id, per_bucket, ["bucket"])
        sinks.write_batch(publish_lead_time_rates(totals).coalesce(1), _summary_path(output), batch_id)

    return _start(deltas, publish, checkpoint, "cancel_rate_by_booking_lead", available_now, interval)


def read_cancel_rate_by_booking_lead(spark: SparkSession, output: str) -> DataFrame:
    snap = sinks.read_snapshot(spark, _summary_path(output))
    return snap.withColumn("_o", LEAD_BANDS.order("booking_lead_time_bucket")).orderBy("_o").drop("_o")


# Marketplace health

_COUNTS = (
    "rows_paired", "shifts_assigned", "shifts_completed", "total_valued", "completed_valued",
    "canceled_valued", "ncns_count", "late_cancels", "problematic", "total_shifts_posted", "shifts_canceled",
)
_MONEY = ("total_gsv", "completed_gsv", "canceled_gsv")


def _health(**values) -> list[Column]:
    return [values.get(m, F.lit(0)).cast("long").alias(m) for m in _COUNTS] + [
        values.get(m, F.lit(0)).cast(MONEY).alias(m) for m in _MONEY
    ]


def health_deltas(shifts: DataFrame, cancels: DataFrame, by_month: bool = False) -> DataFrame:
    """Signed deltas of every health measure (works on streams and tables).

    With ``by_month`` every delta carries the calendar month of its shift row's
    start, and distinct shifts are counted per shift and month.
    """
    keys = ["month"] if by_month else []
    rows = shifts.select(
        "shift_id",
        *([F.trunc(F.to_date("start_ts"), "month").alias("month")] if by_month else []),
        F.col("worker_id").isNotNull().cast("long").alias("_a"),
        is_true("verified").cast("long").alias("_v"),
        F.coalesce((F.col("charge") * F.col("shift_hours")).cast(MONEY), F.lit(0).cast(MONEY)).alias("_val"),
        (F.col("charge") * F.col("shift_hours")).isNotNull().cast("long").alias("_n"),
    ).withColumn("_vval", F.when(F.col("_v") == 1, F.col("_val")).otherwise(F.lit(0).cast(MONEY))).withColumn(
        "_vn", F.col("_n") * F.col("_v")
    )
    keyed = rows.where(F.col("shift_id").isNotNull())
    cancels = cancels.where(F.col("shift_id").isNotNull()).select(
        "shift_id",
        is_ncns().cast("long").alias("_ncns"),
        is_late().cast("long").alias("_late"),
        is_incident().cast("long").alias("_inc"),
    )
    first_cancel = cancels.dropDuplicates(["shift_id"]).select("shift_id")
    first_row = keyed.dropDuplicates(["shift_id", *keys]).select("shift_id", *keys)

    def row_terms(sign: int) -> dict:
        s = F.lit(sign)
        return {
            "rows_paired": s,
            "shifts_assigned": s * F.col("_a"),
            "shifts_completed": s * F.col("_v"),
            "total_gsv": F.col("_val") * s,
            "total_valued": s * F.col("_n"),
            "completed_gsv": F.col("_vval") * s,
            "completed_valued": s * F.col("_vn"),
        }

    own = rows.select(*keys, *_health(**row_terms(1)))
    pairs = keyed.join(cancels, "shift_id").select(
        *keys,
        *_health(
            **row_terms(1),
            canceled_gsv=F.col("_val"),
            canceled_valued=F.col("_n"),
            ncns_count=F.col("_ncns"),
            late_cancels=F.col("_late"),
            problematic=F.col("_inc"),
        )
    )
    matched = keyed.join(first_cancel, "shift_id").select(*keys, *_health(**row_terms(-1)))
    posted = first_row.select(*keys, *_health(total_shifts_posted=F.lit(1)))
    canceled = first_row.join(first_cancel, "shift_id").select(*keys, *_health(shifts_canceled=F.lit(1)))
    return own.unionByName(pairs).unionByName(matched).unionByName(posted).unionByName(canceled)


def publish_health(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The health summary row (per ``keys``) from running totals; sums are NULL until a shift row has arrived."""
    any_rows = F.col("rows_paired") > 0

    def count(c: str) -> Column:
        return F.when(any_rows, F.col(c))

    def gsv(c: str, valued: str) -> Column:
        return money(F.when(any_rows & (F.col(valued) > 0), F.col(c)))

    assigned = count("shifts_assigned")
    return totals.select(
        *keys,
        "total_shifts_posted",
        assigned.alias("shifts_assigned"),
        count("shifts_completed").alias("shifts_completed"),
        "shifts_canceled",
        count("ncns_count").alias("ncns_count"),
        count("late_cancels").alias("late_cancels"),
        pct("shifts_canceled", assigned).alias("overall_cancel_rate"),
        pct("problematic", assigned).alias("problematic_cancel_rate"),
        gsv("total_gsv", "total_valued").alias("total_gsv"),
        gsv("completed_gsv", "completed_valued").alias("completed_gsv"),
        gsv("canceled_gsv", "canceled_valued").alias("canceled_gsv"),
    )


def start_marketplace_health_monitor(
    spark: SparkSession, shifts_path: str, cancels_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    deltas = health_deltas(
        read_log_stream(spark, shifts_path, "shift_log", max_files),
        read_log_stream(spark, cancels_path, "cancel_log", max_files),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        summed = batch.agg(*[F.sum(c).alias(c) for c in (*_COUNTS, *_MONEY)])
        totals = _add_to_snapshot(batch.sparkSession, _totals_path(output), batch_id, summed, [])
        sinks.write_batch(publish_health(totals).coalesce(1), _summary_path(output), batch_id)

    return _start(deltas, publish, checkpoint, "marketplace_health_monitor", available_now, interval)


def read_marketplace_health_monitor(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_snapshot(spark, _summary_path(output))


def start_monthly_marketplace_health_monitor(
    spark: SparkSession, shifts_path: str, cancels_path: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """The health summary per calendar month of shift start, kept current as shifts and cancels arrive.

    Each batch's deltas are summed per month and added to the running totals,
    a table of one row per month, so a batch's work grows with its own size
    and the number of months, not with the history.
    """
    deltas = health_deltas(
        read_log_stream(spark, shifts_path, "shift_log", max_files),
        read_log_stream(spark, cancels_path, "cancel_log", max_files),
        by_month=True,
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("month").agg(*[F.sum(c).alias(c) for c in (*_COUNTS, *_MONEY)])
        totals = _add_to_snapshot(batch.sparkSession, _totals_path(output), batch_id, summed, ["month"])
        sinks.write_batch(publish_health(totals, ["month"]).coalesce(1), _summary_path(output), batch_id)

    return _start(deltas, publish, checkpoint, "monthly_marketplace_health_monitor", available_now, interval)


def read_monthly_marketplace_health_monitor(spark: SparkSession, output: str) -> DataFrame:
    return sinks.read_snapshot(spark, _summary_path(output)).orderBy(F.asc_nulls_first("month"))
