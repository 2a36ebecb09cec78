"""Token counts under a unigram vocabulary, with work shared between words.

A pre-token's most probable segmentation is found by a forward pass: the best score of
each prefix follows from those of shorter prefixes.  Prefixes recur, so the distinct
pre-tokens form a trie, and each prefix is scored once for all words under it.  The trie
is walked level by level, all prefixes of a length at once; the few very long words are
walked depth first, holding only the path to the current node.  The count at each word's
end is kept and serves every occurrence.

Piece probabilities are fitted to the documents by Viterbi training: all start equal,
and each round counts the pieces in the best segmentations of the corpus's distinct words.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from shiftwatch.llm.batches import pieces
from shiftwatch.llm.scratch import Scratch

START = "▁"
KEPT_WORDS = 500_000
ROUNDS = 4
LONG_WORD = 100
WORDS_AT_ONCE = 50_000
CODE_POINTS = 0x110000


class Tails:
    """The beginnings of pieces, of which a text's longest tail among them tells all pieces it ends with.

    ``pieces[t, n - 1]`` is the piece of ``n`` characters that ends tail ``t``, or -1.  Tail 0 is empty.
    """

    def __init__(self, pieces: tuple[str, ...]):
        tails = sorted({piece[:i] for piece in pieces for i in range(len(piece) + 1)} | {""})
        place = {tail: i for i, tail in enumerate(tails)}
        number = {piece: i for i, piece in enumerate(pieces)}
        self.pieces = np.full((len(tails), max(map(len, pieces), default=1)), -1)
        self.shorter = np.zeros(len(tails), np.int64)
        for i, tail in enumerate(tails[1:], 1):
            self.shorter[i] = next(place[tail[k:]] for k in range(1, len(tail) + 1) if tail[k:] in place)
            for n in range(1, len(tail) + 1):
                self.pieces[i, n - 1] = number.get(tail[-n:], -1)
        steps = sorted((place[tail[:-1]] * CODE_POINTS + ord(tail[-1]), i) for i, tail in enumerate(tails) if tail)
        self.steps, self.reached = np.array(steps or [(-1, 0)]).T.copy()

    def after(self, tails: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The longest tails once each text has got one more character."""
        reached, left = np.zeros(len(tails), np.int64), np.arange(len(tails))
        while left.size:
            steps = tails * CODE_POINTS + chars[left]
            at = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
            known = self.steps[at] == steps
            reached[left[known]] = self.reached[at[known]]
            again = ~known & (tails > 0)
            left, tails = left[again], self.shorter[tails[again]]
        return reached


known_tails = lru_cache(maxsize=1)(Tails)


class UnigramCounter(dict):
    """Tokens of each pre-token seen so far."""

    def __init__(self, scores: dict[str, float], byte_score: float):
        self.scores = scores
        self.byte_score = byte_score
        self.endings = {piece[i:] for piece in scores for i in range(len(piece))}
        self.pieces = tuple(scores)
        self.piece_scores = np.array(list(scores.values()), float)
        self.tails = known_tails(self.pieces)

    def walk(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Segment sorted, distinct ``words`` in one walk over their trie, level by level.

        Gives each word's node and, for each node, the number of tokens, the last piece (-1:
        bytes), the node where it starts, and the first node of each level.
        """
        lengths = np.array([len(word) + 1 for word in words])
        text = "".join(START + word for word in words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        begins = np.cumsum(lengths) - lengths
        best, tails = np.zeros(len(chars) + 1), np.zeros(len(chars) + 1, np.int64)
        count, last, origin = np.zeros_like(tails), np.full_like(tails, -1), np.zeros_like(tails)
        node, alive, levels, size = np.zeros(len(words), np.int64), np.arange(len(words)), [0], 1
        above = np.zeros((1, self.tails.pieces.shape[1]), np.int64)
        for depth in range(lengths.max()):
            alive = alive[lengths[alive] > depth]
            parent, char = node[alive], chars[begins[alive] + depth]
            new = np.ones(len(alive), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (char[1:] != char[:-1])
            node[alive] = size - 1 + np.cumsum(new)
            parent, char = parent[new], char[new]
            above = np.column_stack([parent, above[parent - levels[-1], :-1]])
            levels.append(size)
            here = slice(size, size := size + len(parent))
            tails[here] = self.tails.after(tails[parent], char)
            ends = self.tails.pieces[tails[here]]
            n_bytes = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
            top, tokens = best[parent] + n_bytes * self.byte_score, count[parent] + n_bytes
            piece, start = ends[:, 0].copy(), parent.copy()
            for n in range(ends.shape[1]):
                at = np.flatnonzero(ends[:, n] >= 0)
                score, fewer = self.piece_scores[ends[at, n]] + best[above[at, n]], count[above[at, n]] + 1
                better = (score > top[at]) | (score == top[at]) & (fewer < tokens[at])
                at = at[better]
                top[at], tokens[at] = score[better], fewer[better]
                piece[at], start[at] = ends[at, n], above[at, n]
            best[here], count[here], last[here], origin[here] = top, tokens, piece, start
        return node, count[:size], last[:size], origin[:size], np.array(levels + [size])

    def split(self, words: Iterable[str]) -> Iterator[tuple[str, int, list[int]]]:
        """Segment distinct ``words`` in one walk over their trie, depth first.

        Gives each word, its number of tokens and, for each of its prefixes, where the
        last token starts; that list is valid until the next word.
        """
        scores, endings = self.scores, self.endings
        path, best, count, last = "", [0.0], [0], [0]
        for word in sorted(words):
            text = START + word
            shared = len(os.path.commonprefix([path, text]))
            del best[shared + 1 :], count[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                n_bytes = len(text[end - 1].encode("utf-8", "surrogatepass"))
                top, tokens = best[end - 1] + n_bytes * self.byte_score, count[end - 1] + n_bytes
                cut = end - 1
                for start in range(end - 1, -1, -1):
                    piece = text[start:end]
                    if piece not in endings:
                        break
                    score = scores.get(piece)
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and count[start] < tokens - 1:
                            top, tokens, cut = score, count[start] + 1, start
                best.append(top)
                count.append(tokens)
                last.append(cut)
            path = text
            yield word, count[-1], last

    def learn(self, words: Iterable[str]) -> None:
        """Count the tokens of distinct ``words``."""
        short, long = _by_length(words)
        for some in _in_parts(short):
            node, count, *_ = self.walk(some)
            self.update(zip(some, count[node].tolist()))
        for word, tokens, _ in self.split(long):
            self[word] = tokens

    def uses(self, words: dict[str, int]) -> Counter[str]:
        """How often each piece is used in texts that hold each of ``words`` so many times."""
        used: Counter[str] = Counter()
        short, long = _by_length(words)
        for some in _in_parts(short):
            node, _, last, origin, levels = self.walk(some)
            times = np.zeros(len(last), np.int64)
            times[node] = [words[word] for word in some]
            for first, end in zip(levels[-2:0:-1], levels[:1:-1]):
                np.add.at(times, origin[first:end], times[first:end])
            total = np.zeros(len(self.pieces), np.int64)
            np.add.at(total, last[last >= 0], times[last >= 0])
            used.update({self.pieces[i]: int(total[i]) for i in np.flatnonzero(total)})
        for word, _, last in self.split(long):
            text, end = START + word, len(word) + 1
            while end:
                piece = text[last[end] : end]
                if piece in self.scores:
                    used[piece] += words[word]
                end = last[end]
        return used

    def totals(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [t.split() for t in texts]
        if len(self) > KEPT_WORDS:
            self.clear()
        self.learn(set().union(*split) - self.keys())
        for words in split:
            yield len(words), sum(map(self.__getitem__, words))


def _by_length(words: Iterable[str]) -> tuple[list[str], list[str]]:
    """Short words, sorted, and long ones."""
    ordered = sorted(words)
    return [w for w in ordered if len(w) <= LONG_WORD], [w for w in ordered if len(w) > LONG_WORD]


def _in_parts(words: list[str]) -> Iterator[list[str]]:
    return (words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))


@lru_cache(maxsize=1)
def unigram_counter(uses: tuple[tuple[str, int], ...]) -> UnigramCounter:
    """The counter of a vocabulary whose pieces were used so many times.

    One use is added to each, so that unused pieces stay possible.  Characters outside the
    vocabulary count as their bytes, each as rare as an unused piece.
    """
    whole = math.log(sum(n for _, n in uses) + len(uses) + 1)
    return UnigramCounter({piece: math.log(n + 1) - whole for piece, n in uses}, -whole)


def vocabulary_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece model file that stand for text."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        vocabulary.id_to_piece(i)
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
    ]


def _counted(name: str, counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], [name, "n"])


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter[str] = Counter()
    for batch in pieces(batches):
        for text in batch.column(0).to_pylist():
            words.update((text or "").split())
        if len(words) > KEPT_WORDS:
            yield _counted("word", words)
            words.clear()
    yield _counted("word", words)


def fit_pieces(texts: DataFrame, vocabulary: list[str], rounds: int = ROUNDS) -> tuple[tuple[str, int], ...]:
    """How often the words of all ``texts``, a table of one column, use each piece of ``vocabulary``."""
    spark = texts.sparkSession
    counted = texts.mapInArrow(_word_rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = Scratch(spark, "token-counts").save(counted.repartition(tasks), "words")
    uses = tuple((piece, 0) for piece in vocabulary)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(uses)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counter = unigram_counter(shared.value)
            for batch in batches:
                words = dict(zip(*(c.to_pylist() for c in batch.columns)))
                yield _counted("piece", counter.uses(words))

        used = words.mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
        found = dict(map(tuple, used.collect()))
        uses = tuple((piece, found.get(piece, 0)) for piece in vocabulary)
    return uses


def token_counts(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Words and tokens of each whole text: ``doc_id``, ``n_words``, ``n_tokens``.

    ``vocabulary`` is a sentencepiece model file readable by the driver, by default
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``; its fixed size allows sending it to all
    executors.  Only its pieces are taken; their probabilities are fitted to ``docs``.
    NULL, empty and blank texts have no tokens.  Repeated rows stay.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    uses = docs.sparkSession.sparkContext.broadcast(fit_pieces(texts.select("text"), vocabulary_pieces(path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(uses.value)
        for batch in pieces(batches):
            totals = list(counter.totals([t or "" for t in batch.column(1).to_pylist()]))
            words, tokens = (pa.array(c, pa.int64()) for c in zip(*totals))
            yield pa.RecordBatch.from_arrays([batch.column(0), words, tokens], ["doc_id", "n_words", "n_tokens"])

    return texts.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
