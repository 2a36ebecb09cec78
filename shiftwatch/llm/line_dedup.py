"""Removal of lines that earlier documents already hold, against levelled sorted runs.

The keys of all lines seen so far lie in runs: tables bucketed and sorted by key
hash, as in a log-structured merge tree.  Each new batch of documents is reduced to
one row per key, merge-joined with the runs and written as a run of its own.  Each join
shuffles and sorts the runs again: reading their buckets in place took more memory than
an executor may have.  When a level holds
``FANOUT`` runs they are merged into one run of the next level, so a batch meets few
runs however long the history is.

Only DataFrame expressions are used.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shiftwatch.llm.scratch import Scratch

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FANOUT = 3
BATCHES = 4


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case.

    ``lower`` changes other alphabets too, so it serves only lines of ASCII.
    """
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


class LineRuns:
    """Runs of (key hash, first document) under one name in the session's catalog."""

    def __init__(self, spark: SparkSession, name: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.name = name or f"line_runs_{uuid.uuid4().hex}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self._earlier = [t.name for t in spark.catalog.listTables() if t.name.startswith(self.name + "_")]

    def tables(self) -> list[DataFrame]:
        names = self._earlier + [n for level in self.levels for n in level]
        return [self.spark.table(n) for n in names]

    def _write(self, run: DataFrame, level: int) -> None:
        table = f"{self.name}_{uuid.uuid4().hex}"
        # One task per bucket: otherwise every task writes a file into each bucket.
        dealt = run.repartition(self.buckets, "h1")
        dealt.write.format("parquet").bucketBy(self.buckets, "h1").sortBy("h1", "h2").saveAsTable(table)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)

    def add(self, run: DataFrame) -> None:
        """Add a batch's own run and merge the levels that are full."""
        self._write(run, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            merged, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.union, map(self.spark.table, merged)), level + 1)
            for table in merged:
                self.spark.sql(f"DROP TABLE {table}")
            level += 1

    def drop(self) -> None:
        """Remove the runs that this object wrote."""
        for table in [n for level in self.levels for n in level]:
            self.spark.sql(f"DROP TABLE {table}")
        self.levels = [[]]


def keys_of_batch(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """One row per key of a batch: its first and last document, and whether no run holds it yet."""
    known = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    known = known.withColumn("is_new", F.lit(True))
    for run in runs.tables():
        known = known.join(run.select("h1", "h2", F.lit(True).alias("seen")), ["h1", "h2"], "left").select(
            "h1", "h2", "first", "last", (F.col("is_new") & F.col("seen").isNull()).alias("is_new")
        )
    return known


def _repeated_keys(lines: DataFrame, runs: LineRuns, scratch: Scratch) -> DataFrame:
    """Keys of one batch that lose lines, with the document that keeps them, if it is in this batch.

    Adds the batch's run.
    """
    known = scratch.save(keys_of_batch(lines, runs), "keys")
    runs.add(known.where("is_new").select("h1", "h2", "first"))
    return known.where("NOT is_new OR first < last").select(
        "h1", "h2", F.when(F.col("is_new"), F.col("first")).alias("keeper")
    )


def without_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    batches: int = BATCHES,
    runs: LineRuns | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the lines whose key an earlier document holds; lines within one document stay.

    Documents are taken in ascending id order, in ``batches`` ranges of about equal
    count, so a line stays in the document with the smallest id.  With ``runs`` of
    earlier calls, lines seen then go too.  Keys under ``min_chars`` code points are
    never dropped.

    Returns ``doc_id``, ``text`` (kept lines joined by a line feed), ``n_lines`` before
    dropping, ``n_dropped`` and ``row``, the whole input row as a struct.  A NULL or empty
    text is one empty line and gives an empty text.  Rows with the same id count as one
    document, so they take no lines from each other; rows without an id keep all lines.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "line-dedup")
    own_runs = runs or LineRuns(spark)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("copy"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("lines"),
    ).where("doc_id IS NOT NULL")
    shares = [i / batches for i in range(1, batches)]
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    bounds = sorted(set(ids.approxQuantile("id", shares, 0.01))) if shares else []
    batch = sum((F.col("doc_id") > F.lit(int(b))).cast("int") for b in bounds) if bounds else F.lit(0)
    keyed = texts.select("doc_id", "copy", F.posexplode("lines").alias("line", "value")).select(
        "doc_id", "copy", "line", line_key(F.col("value")).alias("key")
    )
    lines = scratch.save(
        keyed.where(F.char_length("key") >= min_chars).select(
            "doc_id", "copy", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), batch.alias("batch")
        ),
        "lines",
        partition_by="batch",
    )
    repeated = [
        _repeated_keys(lines.where(F.col("batch") == i), own_runs, scratch).withColumn("batch", F.lit(i))
        for i in range(len(bounds) + 1)
    ]
    if runs is None:
        own_runs.drop()
    # Most keys occur once, so the repeated ones are few beside the lines.
    dropped = lines.join(reduce(DataFrame.union, repeated), ["batch", "h1", "h2"]).where(
        "keeper IS NULL OR doc_id > keeper"
    )
    marks = (
        dropped.groupBy("doc_id", "copy", F.floor(F.col("line") / 64).cast("int").alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
        .groupBy("doc_id", "copy")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("marks"))
    )
    marked = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_col).alias("copy"),
        F.coalesce(F.col(text_col), F.lit("")).alias("whole"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    ).join(marks, ["doc_id", "copy"], "left")
    kept = F.expr(
        "array_join(filter(split(whole, '\\n', -1), "
        "(x, i) -> getbit(coalesce(marks[cast(i div 64 as int)], 0L), i % 64) = 0), '\\n')"
    )
    n_dropped = F.expr("coalesce(aggregate(map_values(marks), 0L, (n, bits) -> n + bit_count(bits)), 0L)")
    return marked.select(
        "doc_id",
        F.when(F.col("marks").isNull(), F.col("whole")).otherwise(kept).alias("text"),
        F.size(F.split("whole", "\n", -1)).cast("long").alias("n_lines"),
        n_dropped.alias("n_dropped"),
        "row",
    )
