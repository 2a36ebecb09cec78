"""Positions in a linked list that is spread over many tasks.

Following links one by one would take as many rounds as the list is long.  In each round
every element draws a coin, and an element that drew tails leaves the list if the one
before it drew heads; about a quarter leave.  Once the rest fits one task, it is ranked
there, and those that left are put back in reverse order, next to their predecessors.
The work adds up to a few passes over the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shiftwatch.llm.scratch import Scratch

#: Elements that one task ranks, at 24 bytes each.
AT_ONCE = 1 << 20


def _rank_rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Positions of a whole list of at most ``AT_ONCE`` elements, by doubling their links."""
    rest = pd.concat([pd.DataFrame({"id": [], "next": [], "step": []}, dtype="int64"), *frames]).sort_values("id")
    ids = rest["id"].to_numpy()
    if not len(ids):
        return
    last = rest["next"].to_numpy() < 0
    to = np.where(last, np.arange(len(ids)), np.searchsorted(ids, rest["next"].to_numpy()))
    to_end = np.where(last, 0, rest["step"].to_numpy())
    while (to != to[to]).any():
        to_end, to = to_end + to_end[to], to[to]
    yield pd.DataFrame({"id": ids, "position": to_end.max() - to_end})


def rank_list(links: DataFrame, scratch: Scratch, at_once: int = AT_ONCE) -> DataFrame:
    """(id, position) of every element of one linked list, counted from 0.

    ``links`` has the elements' ``id`` and ``next``, both from 0, the last with ``next`` -1.
    """
    rest = scratch.save(links.select("id", "next", F.lit(1).cast("long").alias("step")), "list")
    left = []
    while rest.count() > at_once:
        heads = F.xxhash64("id", F.lit(len(left))) % 2 == 0
        after = rest.where(~heads).select(*[F.col(c).alias(f"after_{c}") for c in rest.columns])
        pairs = scratch.save(rest.where(heads).join(after, F.col("next") == F.col("after_id"), "full"), "pairs")
        leaves = F.col("id").isNotNull() & F.col("after_id").isNotNull()
        left.append(pairs.where(leaves).select(F.col("after_id").alias("id"), F.col("id").alias("before"), "step"))
        shorter = pairs.select(
            F.coalesce("id", "after_id").alias("id"),
            F.coalesce("after_next", "next").alias("next"),
            (F.coalesce("step", F.lit(0)) + F.coalesce("after_step", F.lit(0))).alias("step"),
        )
        rest = scratch.save(shorter, "list")
    ranked = scratch.save(rest.coalesce(1).mapInPandas(_rank_rest, "id long, position long"), "ranked")
    for leavers in reversed(left):
        known = ranked.withColumnRenamed("id", "before")
        back = leavers.join(known, "before").select("id", (F.col("position") + F.col("step")).alias("position"))
        ranked = scratch.save(ranked.union(back), "ranked")
    return ranked
