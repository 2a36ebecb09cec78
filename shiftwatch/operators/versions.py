"""Versioned rows: latest version per key, validity intervals, event de-duplication.

All three are per-key reductions.  ``latest_version`` and ``collapse_events``
are plain aggregations (a max over a struct, a max per column), so Spark runs
a partial aggregation before the shuffle and a key with many copies costs one
row per task, not one task for all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-null ``key``: the row that is greatest by ``order``.

    ``order`` must sort NULLs as wished (e.g. ``updated_at.isNotNull()`` before
    ``updated_at`` so a NULL time ranks lowest).  Remaining ties are broken by
    the other columns, so the result is deterministic.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c != key]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*columns)


def latest_value(column: str, updated_at: str = "updated_at") -> Column:
    """Aggregate: the newest non-null value of ``column``.

    A value without a time ranks lowest; of values logged at the same time, the smallest
    is taken.  Columns are resolved each on its own, so an empty field in a newer version
    does not hide what an older one knew.
    """
    age = F.coalesce(-micros_since_epoch(F.col(updated_at)), F.lit(2**63 - 1))
    known = F.when(F.col(column).isNotNull(), F.struct(age.alias("age"), F.col(column).alias("value")))
    return F.min(known)["value"].alias(column)


def collapse_events(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``; each column takes its greatest non-null value among the copies."""
    rest = [c for c in df.columns if c != key]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max(c).alias(c) for c in rest]).select(*df.columns)


def micros_since_epoch(ts: Column) -> Column:
    """Wall-clock microseconds of a zone-free timestamp, for ordering and range frames."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def validity_intervals(df: DataFrame, key: str, version_ts: str, valid_to: str = "valid_to") -> DataFrame:
    """Add ``valid_to``: the least ``version_ts`` of the same key greater than this row's.

    A range frame over the version time gives tied versions the same
    ``valid_to`` without a self-join.  Versions of one key are few, so the
    per-key window partitions stay small.
    """
    order = micros_since_epoch(F.col(version_ts))
    later = Window.partitionBy(key).orderBy(order).rangeBetween(1, Window.unboundedFollowing)
    return df.withColumn(valid_to, F.min(version_ts).over(later))
