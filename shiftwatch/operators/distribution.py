"""Bucketed counts with each bucket's share of the whole.

The share needs a grand total.  The buckets are a fixed, small set of labels,
so the total is a window over the already aggregated buckets; it never moves
raw rows to one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions.rates import pct

def with_share(buckets: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``share_col = pct(count_col, sum of count_col)`` to a small aggregated frame."""
    return buckets.withColumn(share_col, pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy())))


def histogram(
    df: DataFrame,
    label: Column,
    order: Column,
    label_name: str,
    count_name: str,
    share_name: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Rows per non-empty bucket with their share, ordered by bucket position."""
    agg = df.withColumn(label_name, label)
    grouped = agg.groupBy(label_name).agg(F.count(F.lit(1)).alias(count_name), *extra)
    out = with_share(grouped, count_name, share_name).withColumn("_order", order)
    return out.orderBy("_order").drop("_order")
