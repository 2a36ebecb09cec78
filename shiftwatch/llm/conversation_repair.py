"""The cheapest edits that give a conversation a proper structure.

A proper conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn.  Edits keep, relabel or delete a turn, or insert an empty one.
The cheapest ones are found by weighted interval parsing (CYK): a cell holds, for a span
of turns and for each pair of places in the pattern, the least cost and edits that lead
from one place to the other.  Cells of neighbouring spans combine into the cell of both,
bottom-up by span length.

The pattern is regular, so all ways to split a span give the same cell.  One split is
therefore enough, and spans double from level to level: a conversation of n turns takes
about n combinations instead of n cubed.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shiftwatch.llm.scratch import Scratch
from shiftwatch.llm.turns import STRETCH, in_order

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}

#: Places in the pattern, and where a turn of each role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)

#: Least (cost, edits, new role of each edit) by the places a span leads from and to.
Cell = dict[tuple[int, int], tuple[int, str, str]]
SAME = "="


def _least(options) -> Cell:
    cell: Cell = {}
    for places, edits in options:
        if places not in cell or edits < cell[places]:
            cell[places] = edits
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _least(
        ((p, r), (a[0] + b[0], a[1] + b[1], a[2] + b[2]))
        for (p, q), a in left.items()
        for (q2, r), b in right.items()
        if q == q2
    )


def _insertions() -> Cell:
    """Any number of inserted turns, none included."""
    one = [((p, q), (COSTS[INSERT], INSERT, role)) for role in ROLES for p, q in MOVES[role].items()]
    closure = _least([*(((p, p), (0, "", "")) for p in range(4)), *one])
    while (more := combine(closure, closure)) != closure:
        closure = more
    return closure


INSERTIONS = _insertions()


@lru_cache
def turn_cell(role: str, state: str) -> Cell:
    """One turn with what may be inserted before it; ``state`` is 'x' (must go), 't' (truncated) or '.'."""
    options = [((p, p), (COSTS[DELETE], DELETE, SAME)) for p in range(4)]
    if state != "x":
        extra = TRUNCATED_COST if state == "t" else 0
        options += [(move, (COSTS[KEEP] + extra, KEEP, SAME)) for move in MOVES.get(role, {}).items()]
        options += [(move, (COSTS[RELABEL] + extra, RELABEL, new)) for new in ROLES for move in MOVES[new].items()]
    return combine(INSERTIONS, _least(options))


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str, str]:
    """Cost, edits and new roles for ``turns``, two characters each: role initial and state.

    Of equally cheap edits, those whose letters come first in ASCII order win.
    """
    spans = [turn_cell(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    while len(spans) > 1:
        spans = [combine(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    whole = combine(spans[0], INSERTIONS) if spans else INSERTIONS
    return min(whole[START, end] for end in COMPLETE if (START, end) in whole)


def parse(turns: pd.Series) -> pd.DataFrame:
    """Cost, edits, and a script of the edits with the role that each gives its turn."""
    found = map(cheapest_edits, turns)
    rows = [(cost, edits, "".join(map("".join, zip(edits, roles)))) for cost, edits, roles in found]
    return pd.DataFrame(rows, columns=["cost", "edits", "script"])


def _joined(pieces: str, by: str) -> Column:
    """The texts ``pieces`` of a group in the order of ``by``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, pieces))), lambda p: p[pieces]), "")


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order (``place``), each with its first ``fault``: blank, duplicate, truncated or NULL.

    A duplicate has the role and text of an earlier turn of its conversation.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    same = ("conv_id", "role", "digest")
    placed = in_order(turns.select("conv_id", "turn", *said)).withColumn("digest", F.md5("text"))
    first = placed.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )
    return placed.join(first, list(same), "left").select("conv_id", "turn", "place", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A
    role counts by its first letter.  Blank turns and duplicates must be deleted; keeping a
    truncated turn costs extra.  Of equally cheap repairs, the first by its letters is taken.

    Conversations: ``conv_id``; counts of ``blank``, ``duplicate`` and ``truncated`` turns, by
    first fault; ``illegal``, neighbours whose roles may not follow each other; ``gaps``,
    missing turn numbers between the first and the last; ``cost``; ``audit``, one letter per
    edit (K keep, R relabel, D delete, I insert).  Repaired turns: ``conv_id``, ``edit``, ``role``
    and ``text``, in the order of ``place`` and ``nth``: the original turn's place, from 1, with
    inserted turns before it.

    NULL roles and texts count as empty, turns without a number come first, and rows without
    a ``conv_id`` are ignored.  A conversation with nothing worth keeping loses all its turns.
    """
    scratch = Scratch(turns.sparkSession, "repair")
    judged = scratch.save(with_faults(turns), "turns")
    initial = F.when(F.left("role", F.lit(1)).isin(*MOVES), F.left("role", F.lit(1))).otherwise("-")
    state = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")
    # Two characters a turn: even a very long conversation is a short text, put together from stretches.
    outlines = (
        judged.select("conv_id", "turn", "place", "fault", F.concat(initial, state).alias("outline"))
        .groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch"))
        .agg(
            _joined("outline", "place").alias("outline"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        )
        .groupBy("conv_id")
        .agg(_joined("outline", "stretch").alias("outline"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    )
    gaps = (
        judged.groupBy("conv_id", "turn")
        .agg(F.count(F.lit(1)))
        .groupBy("conv_id")
        .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    )
    edits = F.pandas_udf(parse, "cost long, edits string, script string")
    roles = F.regexp_replace("outline", "(.).", "$1")
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    parsed = scratch.save(
        outlines.withColumn("found", edits("outline")).join(gaps, "conv_id").select(
            "conv_id",
            "gaps",
            "blank",
            "duplicate",
            "truncated",
            (F.length(roles) - 1 - legal).cast("long").alias("illegal"),
            F.col("found.cost"),
            F.col("found.edits").alias("audit"),
            F.col("found.script"),
        ),
        "parsed",
    )
    return parsed.drop("script"), _edited(judged, parsed)


def _edited(judged: DataFrame, parsed: DataFrame) -> DataFrame:
    """The turns that the edits leave, in order."""
    # A step is an original turn's edit with the insertions before it; those at the end stand alone.
    steps = F.regexp_extract_all("script", F.lit("(?:I.)*[KRD].|(?:I.)+$"), F.lit(0))
    edits = (
        parsed.select("conv_id", F.posexplode(steps).alias("before", "step"))
        .select(
            "conv_id",
            (F.col("before") + 1).cast("long").alias("place"),
            F.posexplode(F.regexp_extract_all("step", F.lit(".."), F.lit(0))).alias("nth", "pair"),
        )
        .select("conv_id", "place", "nth", F.left("pair", F.lit(1)).alias("edit"), F.right("pair", F.lit(1)).alias("new"))
        .where(F.col("edit") != DELETE)
    )
    new = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("new")]
    inserted = F.col("edit") == INSERT
    return edits.join(judged.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id",
        "place",
        "nth",
        "edit",
        F.coalesce(new, "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
