"""Packing of whole documents into as few sequences as possible.

Only lengths matter for how documents fit together, and there are at most as many lengths
as a sequence has tokens.  So the packing is planned on the number of documents per
length, however many documents there are, and each document then finds its place by its
length and its number among those of that length.

The plan fills sequences from the longest documents down.  The gap that a document leaves
is looked up among the sums of one, two and three lengths that are still available; a
combination that fills it exactly is used as often as the counts allow.  Where none does,
the longest fitting document goes in and the rest of the gap is looked up again.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from shiftwatch.llm.scratch import Scratch
from shiftwatch.llm.tokens import chunk_tokens, shared_ranks

CONTEXT = 2048
ROWS_PER_BATCH = 1024


class Sums:
    """Lengths that are available, indexed by the sums of one, two and three of them.

    Lengths only run out, so the entry of a sum, the combination with the longest member,
    only ever moves down; a search goes on where the last one stopped.
    """

    def __init__(self, counts: dict[int, int], context: int):
        self.left = [counts.get(n, 0) for n in range(context + 1)]
        self.pairs = list(range(context + 1))
        self.triples = list(range(context + 1))

    def take(self, *lengths: int) -> tuple[int, ...]:
        for n in lengths:
            self.left[n] -= 1
        return lengths

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths that add up to ``total``."""
        left = self.left
        a = min(self.pairs[total], total - 1)
        while 2 * a >= total and not (left[a] and left[total - a] > (2 * a == total)):
            a -= 1
        self.pairs[total] = a
        return (a, total - a) if a and 2 * a >= total else None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to ``gap``."""
        if self.left[gap]:
            return (gap,)
        if pair := self.pair(gap):
            return pair
        a = min(self.triples[gap], gap - 2)
        while a > 0:
            if self.left[a] and (pair := self.pair(gap - a)) and self.left[a] > pair.count(a):
                break
            a -= 1
        self.triples[gap] = a
        return (a, *pair) if a > 0 else None

    def longest(self, most: int) -> int:
        """The longest available length of at most ``most``; 0 if none is."""
        return next((n for n in range(most, 0, -1) if self.left[n]), 0)


def plan_sequences(counts: dict[int, int], context: int = CONTEXT) -> Iterator[tuple[dict[int, int], int]]:
    """Kinds of sequences that use up ``counts`` documents per length: documents per length in one, and how many.

    Each kind uses up a length or leaves less of it than one sequence takes, so there are
    few kinds, whatever the counts.
    """
    sums = Sums(counts, context)
    longest = context
    while longest := sums.longest(longest):
        members, gap = Counter(sums.take(longest)), context - longest
        while gap and (more := sums.exact(gap) or (sums.longest(gap),)) != (0,):
            members.update(sums.take(*more))
            gap -= sum(more)
        again = min(sums.left[n] // k for n, k in members.items())
        for n, k in members.items():
            sums.left[n] -= k * again
        yield dict(members), again + 1


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("task", pa.int32()),
        ("nth", pa.int64()),
    ]
)


def _cut_documents(ranks, context: int, end_id: int):
    """Documents as pieces, numbered within their task among those of equal length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokens, end = chunk_tokens(ranks.value), array("I", [end_id]).tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = tokens.text(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % context + 1
                for piece in range(-(-n // context)):
                    length = stop - start
                    yield doc.as_py(), piece, start, length, ids[4 * start : 4 * stop], task, seen[length]
                    seen[length] += 1
                    start, stop = stop, stop + context

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for row in rows(batches):
            ready.append(row)
            if len(ready) == ROWS_PER_BATCH:
                yield as_batch(ready)
                ready = []
        if ready:
            yield as_batch(ready)

    def as_batch(ready: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), _SCHEMA)], schema=_SCHEMA)

    return run


def _places(counts: dict[int, int], context: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Which sequences take which documents of each length.

    (length, first, last, per_sequence, sequence, offset): documents number ``first`` to
    ``last`` of that length go ``per_sequence`` each into the sequences from ``sequence`` on,
    from ``offset`` in them.
    """
    used, sequence = Counter(), 0
    for members, times in plan_sequences(counts, context):
        offset = 0
        for length, n in members.items():
            yield length, used[length], used[length] + n * times - 1, n, sequence, offset
            used[length] += n * times
            offset += n * length
        sequence += times


def pack_whole_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    context: int = CONTEXT,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into few sequences of at most ``context`` tokens.

    A document is cut only if it is longer than a sequence: into whole sequences, and a first
    piece with the rest.  ``vocabulary`` is a file of byte-pair ranks readable by the driver,
    by default the one in ``$TOKENIZER_DIR``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` in the sequence.  A NULL or empty text is its end token alone; repeated rows
    are packed as often as they occur; no documents give no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "best-fit")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    types = "doc_id long, piece int, start long, length long, token_ids binary, task int, nth long"
    cut = _cut_documents(shared_ranks(spark, vocabulary), context, end_id)
    pieces = scratch.save(texts.mapInArrow(cut, types), "pieces")

    # Documents of one length are numbered through all tasks.  At most ``context`` counts reach the driver.
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = scratch.save(before, "before")
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        list(_places(counts, context)),
        "length long, first long, last long, per_sequence long, sequence long, from long",
    )
    # Written, both tables have a known size, so Spark sends them to the pieces instead of shuffling token ids.
    places = scratch.save(places, "places")
    among = F.col("number") - F.col("first")
    return (
        pieces.join(before.drop("n"), ["length", "task"])
        .withColumn("number", F.col("before") + F.col("nth"))
        .join(places, "length")
        .where(F.col("number").between(F.col("first"), F.col("last")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "token_ids",
            (F.col("sequence") + F.floor(among / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("from") + among % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
