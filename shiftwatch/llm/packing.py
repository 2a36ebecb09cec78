"""Packing of tokenised documents into training sequences of several lengths.

Each task tokenises and packs its own part of the table, so no text is shuffled.
A document first fills windows of the longest context alone.  What is left of it is
routed to the shortest context that holds it, and each tier is packed from the longest
down: a window starts with the longest remainder of its tier, its gap is filled with
whole shorter remainders, largest first, and the last gap with a cut piece.  So all
windows are exactly full, but for the last one of each task.

Windows of one context form step groups of equal token count, so that every training
step has the same number of tokens and the same attention cost.  Groups run on from task
to task, so only the last one of each context is short.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from shiftwatch.llm.scratch import Scratch
from shiftwatch.llm.tokens import chunk_tokens, shared_ranks

CONTEXTS = (128, 256, 512, 1024)
STEP_TOKENS = 1 << 19
TASK_BITS = 40
WAITING = 4096
ROWS_PER_BATCH = 4096


class Packer:
    """Packs remainders that are shorter than the longest context; sizes are in tokens."""

    def __init__(self, contexts: tuple[int, ...], first_id: int):
        self.contexts = sorted(contexts)
        self.first_id = first_id
        self.windows = 0
        self.per_context: dict[int, int] = defaultdict(int)
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.lengths = 0  # bit n is set while remainders of n tokens wait
        self.count = 0

    def window(self, context: int, pieces: list[tuple]) -> Iterator[tuple]:
        """Rows of one window: its pieces with their place in it, and its number among those of its context."""
        sequence, at = self.first_id + self.windows, 0
        number = self.per_context[context]
        self.windows += 1
        self.per_context[context] += 1
        for doc, start, ids, doc_tokens in pieces:
            yield doc, start, len(ids) // 4, ids, doc_tokens, sequence, at, context, number
            at += len(ids) // 4

    def put(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        self.waiting[n].append(piece)
        self.lengths |= 1 << n
        self.count += 1

    def take(self, n: int) -> tuple:
        piece = self.waiting[n].pop()
        if not self.waiting[n]:
            self.lengths &= ~(1 << n)
        self.count -= 1
        return piece

    def add(self, doc: int, ids: bytes) -> Iterator[tuple]:
        """Rows of the windows that document ``doc`` fills alone; the rest of it waits."""
        longest, n = self.contexts[-1], len(ids) // 4
        whole = n - n % longest
        for start in range(0, whole, longest):
            yield from self.window(longest, [(doc, start, ids[4 * start : 4 * (start + longest)], n)])
        if n > whole:
            self.put((doc, whole, ids[4 * whole :], n))

    def pack(self, leave: int) -> Iterator[tuple]:
        """Rows of full windows, until at most ``leave`` remainders wait; with 0, of all."""
        while self.count > leave:
            longest = self.lengths.bit_length() - 1
            context = next(c for c in self.contexts if c >= longest)
            pieces, gap = [self.take(longest)], context - longest
            while gap and self.count:
                fitting = self.lengths & ((2 << gap) - 1)
                if fitting:
                    n = fitting.bit_length() - 1
                    pieces.append(self.take(n))
                    gap -= n
                else:
                    shortest = (self.lengths & -self.lengths).bit_length() - 1
                    doc, start, ids, doc_tokens = self.take(shortest)
                    pieces.append((doc, start, ids[: 4 * gap], doc_tokens))
                    self.put((doc, start + gap, ids[4 * gap :], doc_tokens))
                    gap = 0
            yield from self.window(context, pieces)


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("context", pa.int32()),
        ("number", pa.int64()),
    ]
)


def _pack_rows(ranks, contexts: tuple[int, ...], end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokens, end = chunk_tokens(ranks.value), array("I", [end_id]).tobytes()
        packer = Packer(contexts, TaskContext.get().partitionId() << TASK_BITS)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                yield from packer.add(doc.as_py(), tokens.text(text.as_py() or "") + end)
                if packer.count >= WAITING:
                    yield from packer.pack(WAITING // 2)
        yield from packer.pack(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for row in rows(batches):
            ready.append(row)
            if len(ready) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), _SCHEMA)], schema=_SCHEMA)
                ready = []
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), _SCHEMA)], schema=_SCHEMA)

    return run


def _step_groups(pieces: DataFrame, contexts: tuple[int, ...], step_tokens: int) -> DataFrame:
    """``pieces`` with ``step_group`` for ``number``, windows of a context being counted through all tasks."""
    task = F.shiftright("sequence_id", TASK_BITS)
    windows = pieces.groupBy(task.alias("task"), F.col("context").alias("of")).agg((F.max("number") + 1).alias("n"))
    earlier = Window.partitionBy("of").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = windows.select("task", "of", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    per_step = F.greatest(F.lit(1), F.floor(F.lit(step_tokens) / F.col("context")))
    step = F.floor((F.col("before") + F.col("number")) / per_step)
    place = F.array_position(F.array(*map(F.lit, sorted(contexts))), F.col("context")) - 1
    return pieces.join(F.broadcast(before), (task == F.col("task")) & (F.col("context") == F.col("of"))).select(
        *[c for c in pieces.columns if c != "number"], (step * len(contexts) + place).alias("step_group")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack all tokens into sequences.

    ``vocabulary`` is a file of byte-pair ranks readable by the driver, by default
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``; its fixed size allows sending it to
    all executors.  ``contexts`` are the sequence lengths.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``context`` (the sequence's length when full) and
    ``step_group``.  A NULL or empty text is its end token alone.  Repeated rows are packed
    as often as they occur.  Ids depend on how the table is split into tasks, which for a
    table read from files is the same in every attempt.
    """
    ranks = shared_ranks(docs.sparkSession, vocabulary)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    types = (
        "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
        "sequence_id long, offset long, context int, number long"
    )
    packed = texts.mapInArrow(_pack_rows(ranks, contexts, end_id), types)
    return _step_groups(Scratch(docs.sparkSession, "packing").save(packed, "pieces"), contexts, step_tokens)
