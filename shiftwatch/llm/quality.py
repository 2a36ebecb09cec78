"""Text quality from positive and unlabelled examples.

Trusted good documents are the positives; the rest of the corpus is unlabelled.  A
linear model minimises the non-negative unbiased risk (Kiryo et al., 2017)

    prior * E_good[loss(+1)] + max(0, E_any[loss(-1)] - prior * E_good[loss(-1)])

so no document need be labelled bad, and its logistic scores are probabilities.
Features are how often kinds of characters follow one another and how much lines and
words repeat, over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MAX_FIT_ROWS = 30_000
KINDS = 16
STEPS = 300
RIDGE = 1e-3


def _kinds() -> np.ndarray:
    """The kind of each byte of UTF-8 text."""
    kind = np.full(256, 12, np.uint8)
    groups = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?"]
    groups += [b"|", b"*", b"#$%&@", b"'\"()-:;"]
    for i, group in enumerate(groups):
        kind[list(group)] = i
    kind[:9] = kind[127] = 13
    kind[0x80:0xC0], kind[0xC0:] = 14, 15
    return kind


_KIND = _kinds()
FEATURES = KINDS * KINDS + 5


def text_features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of each pair of neighbouring kinds, two sizes and three measures of repetition."""
    out = np.zeros(FEATURES, np.float32)
    if not text:
        return out
    kind = _KIND[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kind[:-1] * np.uint8(KINDS) + kind[1:], minlength=KINDS * KINDS)
    out[: KINDS * KINDS] = np.sqrt(pairs / max(1, len(kind) - 1))
    blanks = int(((kind == 3) | (kind == 4)).sum())
    lines, words = text.split(b"\n"), text.split()
    out[-5:-3] = np.log1p(len(text)), np.log1p(len(text) / (blanks + 1))
    out[-3] = len(set(lines)) / len(lines)
    if words:
        out[-2:] = len(set(words)) / len(words), sum(map(eq, words, words[1:])) / len(words)
    return out


@dataclass
class QualityModel:
    """A fitted linear model; small enough to travel with each task."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_positive_unlabelled(features: np.ndarray, good: np.ndarray, share: np.ndarray, prior: float) -> QualityModel:
    """Fit on rows of which those marked ``good`` are trusted; all rows count as unlabelled.

    ``share`` is the part of the corpus that each row stands for; the parts add up to 1.
    """
    share = share.astype(np.float32)
    centre = share @ features
    # Filled in place: the sample is the largest thing that the driver holds.
    x = np.ones((len(features), features.shape[1] + 1), np.float32)
    inputs = x[:, :-1]
    np.subtract(features, centre, out=inputs)
    scale = np.sqrt(share @ inputs**2) + np.float32(1e-2)
    np.divide(inputs, scale, out=inputs)
    np.clip(inputs, -8, 8, out=inputs)
    p, w = x[good], np.zeros(x.shape[1], np.float32)
    ridge = np.full_like(w, RIDGE)
    ridge[-1], prior = 0, np.float32(prior)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        up, any_up = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-x @ w))
        negative_risk = share @ np.logaddexp(0, x @ w) - prior * np.logaddexp(0, p @ w).mean()
        negative = (share * any_up) @ x - prior * (up @ p) / len(p)
        gradient = prior * ((up - 1) @ p) / len(p) + negative if negative_risk >= 0 else -negative
        gradient = gradient + ridge * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w = w - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return QualityModel(centre, scale, w.astype(np.float64), float(prior))


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        features = [text_features(t).tobytes() for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["good"], "features": features})


def fit_quality(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = MAX_FIT_ROWS
) -> QualityModel | None:
    """Fit on the documents for which ``usable`` holds.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, NULL unknown).  Bad labels
    serve only to estimate the prior, the share of good documents, for which all labels
    count.  The documents labelled good and the others are drawn apart, by a hash of
    their ids, and weighted by what they stand for: few labels in a large corpus all
    reach the fit.  Together they are about ``max_rows`` at most.  Only if no usable
    document is labelled good there is no model, and None is returned.
    """
    own = docs.where(usable) if usable is not None else docs
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marked = own.select("doc_id").join(known, "doc_id", "left")
    is_good = F.coalesce(F.col("quality") == 1, F.lit(False))
    n_rows, n_known, n_good = marked.agg(F.count("*"), F.count("quality"), F.count_if(is_good)).first()
    if not n_good:
        return None
    n_other = n_rows - n_good
    most_good = max(max_rows // 2, max_rows - n_other)
    most_other = max_rows - min(n_good, most_good)

    def limit(most: int, n: int) -> int:
        return int(min(1.0, most / max(1, n)) * (1 << 40))

    place = F.xxhash64(F.lit("fit"), "doc_id").bitwiseAND((1 << 40) - 1)
    drawn = (
        marked.where(place < F.when(is_good, limit(most_good, n_good)).otherwise(limit(most_other, n_other)))
        .select(F.col("doc_id").alias("drawn_id"), is_good.alias("good"))
        .distinct()
    )
    rows = (
        own.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(drawn), F.col("doc_id").eqNullSafe(F.col("drawn_id")))
        .select("doc_id", "good", "text")
        .mapInPandas(_feature_rows, "doc_id long, good boolean, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    good = rows["good"].to_numpy().astype(bool)
    share = np.where(good, n_good / max(1, good.sum()), n_other / max(1, (~good).sum())) / n_rows
    features = np.frombuffer(b"".join(f.as_buffer() for f in rows["features"]), np.float32).reshape(-1, FEATURES)
    # Copied out: the driver need not hold the fetched rows as well while it fits.
    del rows
    return fit_positive_unlabelled(features, good, share, n_good / n_known)


def score_quality(docs: DataFrame, model: QualityModel | None, score_col: str = "quality_score") -> DataFrame:
    """``docs`` with ``score_col``: the probability that the whole text is good.

    NULL and empty texts are scored like any other, from features that are all 0.
    Without a model every score is 1, so that nothing is rejected.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(1.0))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [text_features(t) for t in texts]
        return pd.Series(model.scores(np.stack(rows)) if rows else [], dtype=float)

    return docs.withColumn(score_col, score(F.col("text").cast("binary")))
