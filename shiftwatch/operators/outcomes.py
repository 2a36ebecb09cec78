"""Attach cancellation outcomes to shifts or bookings without exploding rows.

The reports pair every row of one log with every cancel of the same key and
count the pairs: a booking cancelled twice is two rows, a shift logged twice
and cancelled three times is six.  Materialising those pairs would let one hot
key (a pooled account, a shift cancelled many times) blow up a single task.
Instead the cancels are first reduced to one row of counts per key (a partial
aggregation that runs before the shuffle), joined to the other side one to one,
and every pair count becomes arithmetic on those counts:

* rows after pairing      = max(cancels, 1) per left row
* paired rows             = cancels
* paired no-shows / lates = no-show / late counts of the key
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.flags import is_incident, is_late, is_ncns

# Names of the per-key count columns added by ``attach_cancel_counts``.
CANCELS = "_cancels"
NCNS = "_ncns"
LATE = "_late"
INCIDENTS = "_incidents"
ROWS = "_rows"


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def cancel_counts(cancels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per non-null key of ``cancels``: cancels, no-shows, late cancels and incidents."""
    return (
        cancels.where(keys_present(keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias(CANCELS),
            F.count_if(is_ncns()).alias(NCNS),
            F.count_if(is_late()).alias(LATE),
            F.count_if(is_incident()).alias(INCIDENTS),
        )
    )


def attach_cancel_counts(left: DataFrame, cancels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-key cancel counts onto ``left``; unmatched rows get zeros.

    NULL keys never match.  ``_rows`` is how many rows the left row stands for
    once paired with its cancels.
    """
    counts = cancel_counts(cancels, keys)
    joined = left.join(counts, list(keys), "left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in (CANCELS, NCNS, LATE, INCIDENTS)],
    ).withColumn(ROWS, F.greatest(F.col(CANCELS), F.lit(1)))
