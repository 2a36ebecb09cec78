"""Top-k entities with their share and running share of a grand total.

The top k are taken first (``TakeOrderedAndProject``: each task keeps its own
k best, the driver merges k per task), so the running-sum window runs over k
rows only.  The grand total comes from the whole per-entity aggregate as an
uncorrelated scalar subquery, so shares are of all entities, not of the k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions.rates import pct


def top_k_with_shares(
    per_entity: DataFrame,
    order_by: Sequence[Column],
    count_col: str,
    total: Column,
    k: int,
    share_col: str,
    cumulative_col: str = "cumulative_pct",
) -> DataFrame:
    """First ``k`` rows of ``per_entity`` by ``order_by`` with share and running share of ``total``."""
    top = per_entity.orderBy(*order_by).limit(k)
    running = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        top.withColumn("_total", total)
        .withColumn(share_col, pct(F.col(count_col), F.col("_total")))
        .withColumn(cumulative_col, pct(F.sum(count_col).over(running), F.col("_total")))
        .drop("_total")
        .orderBy(*order_by)
    )
