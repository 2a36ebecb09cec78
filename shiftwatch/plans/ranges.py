"""How far the flagship rates may be off by chance, given that workers differ.

A few workers hold many bookings, so bookings are no independent trials.  The ranges come
from drawing workers anew, with replacement and with all their bookings (a bootstrap over
clusters).  How often a worker is drawn in a repetition follows from a hash of the two.
So any task can work on any worker, one pass serves all repetitions, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.rates import pct
from shiftwatch.operators import outcomes as O
from shiftwatch.plans.bookings import booking_outcome_counts

REPETITIONS = 4000
# A repetition counts if the number of workers drawn is this near to the number of workers.
TOLERANCE = 0.1
MEASURES = {"cancel": O.CANCELS, "ncns": O.NCNS, "late": O.LATE}
WORKERS_AT_ONCE = 256

# Chances that an event that happens once on average happens at most 0, 1, 2, ... times.
_AT_MOST = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 18)]))


def times_drawn(workers: np.ndarray, repetitions: int) -> np.ndarray:
    """How often each worker (a 64-bit hash) is drawn in each repetition: once on average (Poisson)."""
    x = workers.astype(np.uint64)[:, None] + np.arange(1, repetitions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_AT_MOST, (x >> np.uint64(11)) / 2.0**53, side="right").astype(np.float64)


def _repeated_totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per repetition, this task's sums of all counts over the workers drawn."""
    totals, columns = 0.0, None
    for frame in frames:
        columns = frame.columns[1:]
        for at in range(0, len(frame), WORKERS_AT_ONCE):
            some = frame.iloc[at : at + WORKERS_AT_ONCE]
            totals = totals + times_drawn(some["worker"].to_numpy(), REPETITIONS).T @ some[columns].to_numpy(np.float64)
    if columns is not None:
        yield pd.DataFrame(totals, columns=columns).assign(repetition=np.arange(REPETITIONS))


def cancel_rate_ranges(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per booking lead-time bucket and measure, the flagship rate and the range that holds 95% of redrawn rates."""
    bands = B.BOOKING_LEAD
    counts = (O.ROWS, *MEASURES.values())
    names = [f"{c}{i}" for i in range(len(bands.labels)) for c in counts]
    place = bands.order(bands.label("lead_time"))
    per_worker = (
        booking_outcome_counts(bookings, cancels)
        .groupBy("worker_id")
        .agg(*[F.coalesce(F.sum(F.when(place == i, F.col(c))), F.lit(0)).alias(f"{c}{i}") for i in range(len(bands.labels)) for c in counts])
        .select(F.xxhash64("worker_id").alias("worker"), F.lit(1).cast("long").alias("drawn"), *names)
    )

    def by_bucket(totals: DataFrame) -> DataFrame:
        """One row per bucket and measure: rows of the bucket and how many of them count."""
        rows = [
            F.struct(F.lit(label).alias("booking_lead_time_bucket"), F.lit(m).alias("measure"), F.col(f"{O.ROWS}{i}").alias("n"), F.col(f"{c}{i}").alias("k"))
            for i, label in enumerate(bands.labels)
            for m, c in MEASURES.items()
        ]
        return totals.select(F.inline(F.array(*rows))).where("n > 0")

    measured = per_worker.agg(*[F.sum(c).alias(c) for c in ("drawn", *names)])
    workers = measured.select("drawn").scalar()
    fields = ", ".join(f"{c} double" for c in ("drawn", *names))
    redrawn = (
        per_worker.mapInPandas(_repeated_totals, f"{fields}, repetition int")
        .groupBy("repetition")
        .agg(*[F.sum(c).alias(c) for c in ("drawn", *names)])
        .where(F.abs(F.col("drawn") - workers) <= TOLERANCE * workers)
    )
    keys = ["booking_lead_time_bucket", "measure"]
    middle = F.percentile(F.col("k") * 100 / F.col("n"), F.array(F.lit(0.025), F.lit(0.975)))
    ranges = by_bucket(redrawn).groupBy(*keys).agg(middle.alias("middle"))
    return by_bucket(measured).join(ranges, keys).select(
        *keys, pct("k", "n").alias("rate"), F.get("middle", F.lit(0)).alias("rate_low"), F.get("middle", F.lit(1)).alias("rate_high")
    )
