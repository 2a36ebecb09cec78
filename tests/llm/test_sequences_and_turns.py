"""Packing of whole documents, the tree of conversation beginnings and conversation repair, against plain Python.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from shiftwatch.llm.best_fit import pack_whole_documents, plan_sequences
from shiftwatch.llm.conversation_repair import cheapest_edits, combine, repair_conversations, turn_cell
from shiftwatch.llm.conversation_trie import conversation_trie
from shiftwatch.llm.list_ranking import rank_list
from shiftwatch.llm.scratch import Scratch

TURNS = "conv_id long, turn long, role string, text string, depth string, place string"


def _first_fit(counts: Counter, size: int) -> int:
    """Sequences that first-fit packing of the longest first takes."""
    gaps: list[int] = []
    for n in sorted(counts.elements(), reverse=True):
        i = next((i for i, gap in enumerate(gaps) if gap >= n), None)
        if i is None:
            gaps.append(size - n)
        else:
            gaps[i] -= n
    return len(gaps)


def test_gaps_are_filled_exactly_where_lengths_allow():
    assert [k for _, k in plan_sequences({7: 50, 2: 50, 1: 50, 10: 3}, 10)] == [3, 50]
    rng, sequences, first_fit = random.Random(4), 0, 0
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(0, 60)))
        used = Counter()
        kinds = list(plan_sequences(counts, 30))
        for members, times in kinds:
            assert sum(n * k for n, k in members.items()) <= 30
            used.update({n: k * times for n, k in members.items()})
        assert used == counts
        sequences += sum(times for _, times in kinds)
        first_fit += _first_fit(counts, 30)
    assert sequences <= first_fit


def test_documents_stay_whole_and_give_back_every_token(spark):
    rng = random.Random(1)
    texts = [None, "", "a <|endoftext|> b", "same text", "same text", " ".join(str(rng.random()) for _ in range(300))]
    texts += [" ".join(rng.choices(["one", "zwei", "três", "\n"], k=rng.randint(1, 70))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = pack_whole_documents(docs.repartition(5), context=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in enumerate(texts):
        own = sorted(pieces[i])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [k for _, _, part in own for k in part] == ids
        assert [p[0] for p in own] == list(range(-(-len(ids) // 64))) and all(len(p[2]) == 64 for p in own[1:])
        assert [p[1] for p in own] == [0, *itertools.accumulate(len(p[2]) for p in own)][:-1]
        total += len(ids)
    for parts in sequences.values():
        parts.sort()
        ends = list(itertools.accumulate(n for _, n in parts))
        assert [at for at, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= -(-total // 64) + 1
    assert pack_whole_documents(docs.where("false")).count() == 0


def test_a_list_is_ranked_in_rounds(spark):
    order = random.Random(2).sample(range(10_000), 400)
    links = spark.createDataFrame(list(zip(order, [*order[1:], -1])), "id long, next long").repartition(4)
    for at_once in (20, 1000):
        got = {r.id: r.position for r in rank_list(links, Scratch(spark, "test"), at_once).collect()}
        assert got == {x: i for i, x in enumerate(order)}
    assert rank_list(links.where("false"), Scratch(spark, "test")).count() == 0


def test_trie_of_shared_beginnings(spark):
    rng = random.Random(3)
    talks = {c: [("user", rng.choice("ab") * rng.choice([1, 2])) for _ in range(rng.randint(1, 5))] for c in range(0, 120, 2)}
    talks[500] = [("user", "a")] * 2100  # runs over several stretches of turn numbers
    talks[501] = [("user", "a")] * 2099 + [("user", "é")]
    rows = [(c, 3 * i, r, t, "x", "y") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows += [(7, None, None, None, "x", "y"), (7, 1, "user", "a", "x", "y"), (None, 1, "user", "a", "x", "y")]
    talks |= {7: [("", ""), ("user", "a")], 9: []}
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    more = spark.createDataFrame([(9,), (7,), (None,)], "conv_id long")

    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[d, hash(tuple(talks[c][:d]))].append(c)
    want = {(cs[0], d): [len(cs), 0, 0, 0] for (d, _), cs in members.items()}
    for (d, _), cs in sorted(members.items(), reverse=True):
        parent = members[d - 1, hash(tuple(talks[cs[0]][: d - 1]))][0] if d else None
        own = want[cs[0], d]
        own[2] = own[2] or 1
        own[3] += (len(cs) - 1) * len(talks[cs[0]][d - 1][1].encode()) if d else 0
        if d:
            above = want[parent, d - 1]
            above[1], above[2], above[3] = above[1] + 1, above[2] + own[2], above[3] + own[3]
        own.append(parent)
    nodes, ends = conversation_trie(turns, more, at_once=2000)
    got = {(r.conv_id, r.depth): [r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.parent_conv_id] for r in nodes.collect()}
    assert got == want
    assert {(r.conv_id, r.depth) for r in ends.collect()} == {(c, len(t)) for c, t in talks.items()}
    assert all(talks[r.end_conv_id][: r.depth] == talks[r.conv_id] for r in ends.collect())
    assert conversation_trie(turns.where("false"))[0].count() == 0


def _all_repairs(turns: str):
    """(cost, letters) of every repair with at most two insertions in a place, by trying them all."""
    costs = {"K": 0, "R": 1, "D": 2, "I": 5}
    inserted = [[("I", r) for r in roles] for n in range(3) for roles in itertools.product("ua", repeat=n)]
    choices = [inserted]
    for role, state in zip(turns[::2], turns[1::2]):
        edits = [[("D", "")]] + ([[("K", role)], [("R", "u")], [("R", "a")]] if state != "x" else [])
        choices += [edits, inserted]
    truncated = [state == "t" for state in turns[1::2]]
    for pick in itertools.product(*choices):
        roles = "".join(r for part in pick for _, r in part)
        pairs = roles.removeprefix("s")
        if pairs == "ua" * (len(pairs) // 2) and roles != "s":
            extra = sum(5 for cut, part in zip(truncated, pick[1::2]) if cut and part[0][0] != "D")
            letters = "".join(e for part in pick for e, _ in part)
            yield sum(costs[e] for e in letters) + extra, letters


def test_cheapest_edits_equal_trying_all():
    alphabet = [r + s for r in "sua-" for s in ".tx"]
    for n in range(3):
        for turns in map("".join, itertools.product(alphabet, repeat=n)):
            assert cheapest_edits(turns)[:2] == min(_all_repairs(turns)), turns


def test_every_way_to_split_a_span_gives_the_same_cell():
    rng = random.Random(6)
    for _ in range(50):
        turns = [(rng.choice("sua-"), rng.choice("..tx")) for _ in range(7)]
        cells = {(i, i + 1): turn_cell(*t) for i, t in enumerate(turns)}
        for length in range(2, 8):
            for i in range(8 - length):
                ways = [combine(cells[i, k], cells[k, i + length]) for k in range(i + 1, i + length)]
                assert all(way == ways[0] for way in ways)
                cells[i, i + length] = ways[0]


def test_repaired_turns(spark):
    rows = [
        (1, 2, "assistant", "Fine.\t"), (1, 1, "user", "Hi?"), (1, 5, "assistant", "Fine.\t"), (1, 6, "user", "And"),
        (2, None, None, None), (3, 1, "user", "Anyone there?"), (3, 2, "assistant", "Yes!"), (3, 3, "system", "Be kind."),
        (None, 1, "user", "Lost."), (4, 0, "user", "Hello."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    found, repaired = repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 1, 2, "KKD"), 4: (0, 0, 0, 0, 0, 2, "D")
    }
    said = [(r.conv_id, r.edit, r.role, r.text) for r in repaired.orderBy("conv_id", "place", "nth").collect()]
    assert said == [
        (1, "K", "user", "Hi?"), (1, "K", "assistant", "Fine.\t"),
        (3, "K", "user", "Anyone there?"), (3, "K", "assistant", "Yes!"),
    ]
    assert repair_conversations(turns.where("false"))[0].count() == 0
