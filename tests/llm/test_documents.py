"""Corpus operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import itertools
import os
import random
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shiftwatch.llm.fingerprints import fingerprint, likeness
from shiftwatch.llm.line_dedup import LineRuns, without_repeated_lines
from shiftwatch.llm.mixing import mix_sources, mixing_plan
from shiftwatch.llm.packing import pack_documents
from shiftwatch.llm.quality import fit_quality, score_quality
from shiftwatch.llm.token_counts import UnigramCounter, fit_pieces, token_counts

SCHEMA = "doc_id long, text string, source string, n_lines long, size long, row string"


def _texts() -> list[str | None]:
    """Made-up texts: base texts, edited and exact copies, shared lines, blanks and a very long one."""
    rng = random.Random(3)
    words = ["w" + str(i) for i in range(400)] + ["É", "don't", "日本"]
    texts: list[str | None] = [None, "", "  \n\t", "one", "One two\nthree", "a\n\n\nb", "\n"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + "\n" + rng.choice(["Shared Footer Line", " shared footer line\t", "other"]))
    texts += [texts[9], texts[9], " ".join(rng.choice(words) for _ in range(30_000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i - 20, t, [None, "b", "a"][i % 3], 1, None, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("batches", [1, 4])
def test_lines_stay_in_the_first_document_only(docs, empty, batches):
    first, expected = {}, {}
    ordered = sorted((r.doc_id, (r.text or "").split("\n")) for r in docs.collect())
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc, lines in ordered:
        keys = [line.strip(" \t\n\x0b\f\r").translate(lower) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 10 or first.setdefault(k, doc) == doc]
        expected[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    result = without_repeated_lines(docs, batches=batches).select("doc_id", "text", "n_lines", "n_dropped")
    assert _rows(result) == expected
    assert sum(n for _, _, n in expected.values()) > 10
    assert without_repeated_lines(empty, batches=batches).count() == 0


def test_lines_of_earlier_batches_go_after_merged_levels(spark):
    runs = LineRuns(spark, buckets=2)
    for i in range(7):
        batch = spark.createDataFrame([(i, f"line number {i}\nline number {max(0, i - 5)}")], "doc_id long, text string")
        kept = without_repeated_lines(batch, batches=1, runs=runs).first()
        assert kept.n_dropped == (1 if i else 0)
    assert [len(level) for level in runs.levels] == [1, 2]
    runs.drop()


def test_lines_of_rows_with_one_id_or_none(spark):
    """Made-up rows: two texts under one id, and one without an id."""
    rows = [(1, "the first line\nthe second line"), (1, "the second line\nthe third line"), (2, "the third line\nthe last line")]
    rows += [(None, "the first line\nthe last line"), (1, "the first line\nthe second line")]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), batches=2)
    wanted = [r if r[0] != 2 else (2, "the last line") for r in rows]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in wanted)


def test_mix_reaches_targets_and_repeats(docs, empty):
    plan = mixing_plan(docs).select("doc_id", "row.source", "size", "source_size", "target", "copies").toPandas()
    assert (plan["size"] == [len((t or "").encode().split()) for t in docs.toPandas().text]).all()
    sources = plan.fillna({"source": "~"}).groupby("source").first()
    assert (sources.target <= 2 * sources.source_size).all()
    assert abs(sources.target.sum() - 1.5 * sources.source_size.sum()) < 1e-6 * sources.target.sum()
    assert plan.copies.between(0, 2).all()
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing_plan(empty).count() == 0


def test_targets_equal_a_plain_allocation(spark):
    """Targets rise by weight until sources reach twice their size, over random made-up sources."""
    rng = random.Random(9)
    for _ in range(3):
        sizes = {name: int(1000 ** rng.random()) for name in rng.sample(["a", "b", "B", "c", "é", "z", "zz"], rng.randint(1, 7))}
        rows = [(i, name, "w " * n) for i, (name, n) in enumerate(sizes.items())]
        got = mixing_plan(spark.createDataFrame(rows, "doc_id long, source string, text string"))
        weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}
        targets, left = {}, 1.5 * sum(sizes.values())
        while open_ := {n: w for n, w in weights.items() if n not in targets}:
            shares = {n: left * w / sum(open_.values()) for n, w in open_.items()}
            full = {n: 2.0 * sizes[n] for n in open_ if shares[n] > 2 * sizes[n]}
            targets |= full or shares
            left -= sum(full.values())
        assert {r.row.source: pytest.approx(r.target) for r in got.collect()} == targets


def test_packing_gives_back_every_token(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs).toPandas().sort_values(["doc_id", "start"])
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id]
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == [0, *own.length.cumsum()][:-1]
        assert (own.doc_tokens == len(ids)).all()
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.cumsum().sort_index() == (pieces.length + pieces.offset).sort_index()).all()
    sizes = placed.length.sum()
    assert sizes.max() <= 1024 and (~sizes.isin([128, 256, 512, 1024])).sum() <= docs.rdd.getNumPartitions()
    assert pack_documents(empty).count() == 0


def test_step_groups_run_on_from_task_to_task(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), F.col("id").cast("int")).alias("text"))
    pieces = pack_documents(docs.repartition(8), contexts=(64, 256), step_tokens=1024).toPandas()
    windows = pieces.groupby(["context", "step_group"]).sequence_id.nunique().reset_index()
    assert windows.step_group.is_unique
    for context, groups in windows.groupby("context"):
        assert len(groups) > 1 and (groups.sequence_id != 1024 // context).sum() <= 1
        assert groups.sequence_id.max() == 1024 // context


def _hash(*values: int | str) -> int:
    """Spark's ``xxhash64`` of texts and 64-bit numbers; a tuple holds a 32-bit one."""
    h = 42
    for v in values:
        raw = v.encode() if isinstance(v, str) else struct.pack("<i", *v) if isinstance(v, tuple) else struct.pack("<q", v)
        h = xxhash.xxh64_intdigest(raw, seed=h & (1 << 64) - 1)
    return h - (1 << 64) if h >> 63 else h


def _plain_fingerprint(text: str) -> list[str]:
    """The same definition, element by element: two smallest numbered word pairs per bin, in text order."""
    places = (1 << 24) - 1
    words = [_hash(w) for w in text.split()]
    seen, bins = {}, {}
    for i, w in enumerate(words):
        run = _hash(w, words[i + 1] if i + 1 < len(words) else 0) >> 24
        seen[run] = seen.get(run, -1) + 1
        element = _hash(run, (seen[run],)) & ~places
        bins.setdefault(element >> 58, []).append((element, i))
    entries = []
    for number, elements in sorted(bins.items()):
        chosen = sorted(sorted(elements)[:2], key=lambda e: e[1])
        value = _hash(*[element >> 24 for element, _ in chosen]) & (1 << 64) - 1
        entries.append(f"{number + 32:02X}{value:016X}"[:8])
    return entries


def test_fingerprints_equal_their_definition(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect() if len(r.text or "") < 5000}
    got = _rows(docs.select("doc_id", fingerprint(F.col("text"))))
    assert {i: got[i][0] for i in texts} == {i: _plain_fingerprint(t) for i, t in texts.items()}


def test_fingerprints_follow_order_and_edits(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(300)}" for _ in range(600)]
    texts = {
        "same": words, "edited": words[:500] + ["x"] * 100, "moved": [w for i in range(0, 600, 2) for w in words[i : i + 2][::-1]],
        "other": [f"v{i}" for i in range(600)], "repeated": ["a"] * 600, "short": ["a"], "none": [],
    }
    rows = [(k, " ".join(words), " ".join(v)) for k, v in texts.items()] + [("null", None, "")]
    pairs = spark.createDataFrame(rows, "name string, a string, b string")
    near = _rows(pairs.select("name", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))))
    near = {k: v[0] for k, v in near.items()}
    assert near["same"] == near["null"] == 1
    assert 1 > near["edited"] > 0.5 > near["moved"]
    assert near["other"] < 0.2 and near["none"] == 0


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(rng.randint(5, 80))]
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), int(not bad)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality").where("doc_id < 400"), F.col("doc_id") < 400)
    scored = score_quality(docs, model).where("doc_id >= 400").toPandas()
    assert scored.quality_score.between(0, 1).all() and len(scored) == 202
    known = scored.dropna(subset=["quality"])
    assert ((known.quality_score >= 0.3) == (known.quality == 1)).mean() > 0.95
    assert fit_quality(docs, docs.select("doc_id", "quality").where("false")) is None


def test_few_labels_in_a_large_corpus_reach_the_quality_fit(spark):
    rows = [(i, "QX!! " * (5 + i % 7) if i % 4 == 0 else "some plain words " * (5 + i % 7)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1000, 1008)], "doc_id long, quality int")
    model = fit_quality(docs, labels, max_rows=100)
    assert model is not None and model.prior == 0.75
    scored = score_quality(docs, model).toPandas()
    assert ((scored.quality_score >= 0.3) == (scored.doc_id % 4 > 0)).mean() > 0.95


def test_token_counts_equal_a_full_search(docs, empty):
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "ab": -2.2, "b": -2.6, "abc": -6.0, "c": -2.0, "▁ab": -4.3}
    counter = UnigramCounter(scores, -9.0)

    def search(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        ways = [(search(text[n:]), scores[text[:n]], 1) for n in range(1, len(text) + 1) if text[:n] in scores]
        size = len(text[0].encode())
        ways.append((search(text[1:]), -9.0 * size, size))
        return max(((rest + own, tokens - n) for (rest, tokens), own, n in ways))

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abcé", repeat=n)]
    assert [n for _, n in counter.totals(words)] == [-search("▁" + w)[1] for w in words]
    counted = _rows(token_counts(docs))
    assert {i: n for i, (n, _) in counted.items()} == {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert token_counts(empty).count() == 0


def test_words_are_segmented_alike_level_by_level_and_depth_first():
    rng = random.Random(5)
    pieces = {"".join(rng.choices("▁abcé日", k=rng.randint(1, 5))): rng.choice([-2.0, -3.0, -4.5]) for _ in range(90)}
    counter = UnigramCounter(pieces, -6.0)
    words = sorted({"".join(rng.choices("abcé日𝒳", k=rng.randint(1, 12))) for _ in range(500)})
    node, count, last, origin, _ = counter.walk(words)
    for word, at, (_, tokens, cuts) in zip(words, node, counter.split(words), strict=True):
        assert count[at] == tokens
        text, end = "▁" + word, len(word) + 1
        while end:
            piece = text[cuts[end] : end]
            assert (counter.pieces[last[at]] if last[at] >= 0 else None) == (piece if piece in pieces else None)
            at, end = origin[at], cuts[end]
        assert at == 0


def test_piece_probabilities_come_from_the_documents(spark):
    texts = spark.createDataFrame([("e e e ab",), ("e ab abé",), (None,)], "text string").repartition(2)
    uses = dict(fit_pieces(texts, ["▁ab", "▁", "a", "b", "e", "zz"]))
    assert uses == {"▁ab": 3, "▁": 4, "a": 0, "b": 0, "e": 4, "zz": 0}
