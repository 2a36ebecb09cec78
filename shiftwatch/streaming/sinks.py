"""Exactly-once sinks for micro-batches on plain Parquet.

Structured Streaming may hand ``foreachBatch`` the same batch id again after a
failure.  Every write here is keyed by the batch id and replaces that batch's
folder, so a replay rewrites identical rows instead of adding them twice; a
folder counts only once Spark's committer has marked it ``_SUCCESS``.

* Snapshots: each batch writes the whole (small) summary as ``batch-<id>``;
  readers take the newest committed one.
* Change logs: each batch appends the rows whose keys changed as
  ``batch-<id>``; readers take the newest row per key, so a batch costs what
  it changed, not the size of the table.  Every ``COMPACT_EVERY`` batches the
  log up to there is also folded into one table, ``folded-<id>``, from which
  readers start; older folders are then no longer read or checked.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.sources.tables import COMMIT_MARKER, _fs

BATCH_PREFIX = "batch-"
FOLDED_PREFIX = "folded-"
COMPACT_EVERY = 20


def batch_dir(path: str, batch_id: int, prefix: str = BATCH_PREFIX) -> str:
    return f"{path.rstrip('/')}/{prefix}{batch_id:020d}"


def committed_batches(
    spark: SparkSession, path: str, before: int | None = None, prefix: str = BATCH_PREFIX
) -> Iterator[int]:
    """Ids of the committed batch folders under ``path``, newest first; each is checked only when asked for."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    ids = sorted((int(n[len(prefix) :]) for n in names if n.startswith(prefix)), reverse=True)
    for batch_id in ids:
        if before is not None and batch_id >= before:
            continue
        marker, _ = _fs(spark, f"{batch_dir(path, batch_id, prefix)}/{COMMIT_MARKER}")
        if fs.exists(marker):
            yield batch_id


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_dir(path, batch_id))


def previous_snapshot(spark: SparkSession, path: str, batch_id: int | None) -> DataFrame | None:
    """The newest committed snapshot written by a batch before ``batch_id``."""
    newest = next(committed_batches(spark, path, batch_id), None)
    return None if newest is None else spark.read.parquet(batch_dir(path, newest))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    return previous_snapshot(spark, path, None)


def write_changes(df: DataFrame, path: str, batch_id: int, keys: Sequence[str]) -> None:
    """Append the changed rows of one batch to a change log (a replay replaces them)."""
    write_batch(df.withColumn("_batch", F.lit(batch_id).cast("long")), path, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        folded = read_changelog(df.sparkSession, path, keys, before=batch_id + 1, start_before=batch_id)
        folded.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            batch_dir(path, batch_id, FOLDED_PREFIX)
        )


def read_changelog(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    before: int | None = None,
    start_before: int | None = None,
) -> DataFrame | None:
    """Newest row per key over the committed batches of a change log (optionally only batches before ``before``).

    Reads the newest folded table and the batches after it; ``start_before`` leaves out
    folded tables from that batch on, so that a replayed batch never reads what it rewrites.
    """
    start = next(committed_batches(spark, path, before if start_before is None else start_before, FOLDED_PREFIX), None)
    later = takewhile(lambda b: start is None or b > start, committed_batches(spark, path, before))
    folders = [batch_dir(path, b) for b in later]
    if start is not None:
        folders.append(batch_dir(path, start, FOLDED_PREFIX))
    if not folders:
        return None
    allrows = spark.read.parquet(*folders)
    cols = [c for c in allrows.columns if c != "_batch"]
    rest = [c for c in cols if c not in keys]
    best = allrows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_batch").alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)
