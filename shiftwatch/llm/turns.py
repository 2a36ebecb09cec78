"""Turns of conversations in order, also of conversations too long for one task.

A window over a whole conversation would put all its turns in one task.  Turns are
therefore dealt to stretches of turn numbers: what comes before a turn is the total of
the earlier stretches plus that of the earlier turns in its own.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Turn numbers per stretch.
STRETCH = 1024


def running(
    turns: DataFrame,
    stretch: Column,
    order: list,
    values: dict[str, Column],
    total: Callable = F.sum,
    add: Callable = operator.add,
) -> DataFrame:
    """``turns`` with the running ``total`` of each of ``values`` per ``conv_id``, the turn itself included.

    ``add`` joins the totals of two stretches; 0 stands for no turns.
    """
    dealt = turns.withColumns({"_stretch": stretch, **{f"_{n}": v for n, v in values.items()}})
    by_stretch = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = (
        dealt.groupBy("conv_id", "_stretch")
        .agg(*[total(f"_{n}").alias(n) for n in values])
        .select("conv_id", "_stretch", *[F.coalesce(total(n).over(by_stretch), F.lit(0)).alias(f"_before_{n}") for n in values])
    )
    here = dealt.withColumns({n: total(f"_{n}").over(within) for n in values})
    whole = {n: add(F.col(f"_before_{n}"), F.col(n)) for n in values}
    return here.join(before, ["conv_id", "_stretch"]).select(*turns.columns, *[v.alias(n) for n, v in whole.items()])


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, from 1 by ``turn`` within each conversation.

    Turns without a number come first; role and text settle equal numbers.  Rows without
    a ``conv_id`` belong to no conversation and are left out.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62)))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    return running(turns.where("conv_id IS NOT NULL"), stretch, order, {"place": F.lit(1).cast("long")})
