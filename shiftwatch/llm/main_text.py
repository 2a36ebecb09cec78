"""The main text of web pages, by a graphical model over the page's tree.

Every block of a page is either main text or not.  Its element, its names, its length and
its share of links speak for one or the other, and so does its parent's label: text within
an article is mostly article, text within a menu is not.  Messages passed from the leaves
up and from the root down give each block's exact probability (sum-product).  The weights
are trained on labelled pages by the gradient of their likelihood, which the same messages
provide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shiftwatch.llm.batches import pieces
from shiftwatch.llm.dom import Page
from shiftwatch.llm.page_samples import AROUND, TEXT, labelled_pages

TAGS = (
    "article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "ul", "ol", "li", "table", "td", "pre", "blockquote",
    "nav", "header", "footer", "aside", "form", "html",
)
KINDS = (*AROUND, "text")
_KIND_OF = {name: i for i, (_, names) in enumerate([*AROUND.values(), TEXT]) for full in names for name in full.split("-") if name}
_KIND_OF |= {full: i for i, (_, names) in enumerate([*AROUND.values(), TEXT]) for full in names if full}
#: Columns that name a block's element and kinds; as many again name its parent's.
NAMES = len(TAGS) + len(KINDS)
FEATURES = 2 * NAMES + 6
STEPS = 250


def block_features(page: Page) -> np.ndarray:
    """One row per block: element and kinds that its names suggest, its parent's, text lengths and link shares."""
    n = len(page.tags)
    own, linked = np.zeros(n), np.zeros(n)
    for block, text, in_link in page.pieces:
        own[block] += len(text)
        linked[block] += len(text) * in_link
    total, total_linked = own.copy(), linked.copy()
    for i in range(n - 1, 0, -1):
        total[page.parents[i]] += total[i]
        total_linked[page.parents[i]] += total_linked[i]
    x = np.zeros((n, FEATURES), np.float32)
    for i, (tag, name) in enumerate(zip(page.tags, page.names)):
        if tag in TAGS:
            x[i, TAGS.index(tag)] = 1
        for word in {name, *re.split(r"[^a-z]+", name)} - {""}:
            if word in _KIND_OF:
                x[i, len(TAGS) + _KIND_OF[word]] = 1
    x[1:, NAMES : 2 * NAMES] = x[page.parents[1:], :NAMES]
    x[:, -6] = 1
    x[:, -5] = np.minimum(np.log1p(own), 6) / 6
    x[:, -4] = np.minimum(np.log1p(total), 8) / 8
    x[:, -3] = linked / np.maximum(own, 1)
    x[:, -2] = total_linked / np.maximum(total, 1)
    x[:, -1] = total / max(total[0], 1)
    return x


class Forest:
    """Trees of many pages, with their nodes grouped by depth so that messages pass level by level."""

    def __init__(self, parents: list[list[int]]):
        starts = np.cumsum([0] + [len(p) for p in parents])
        self.roots = starts[:-1]
        self.parent = np.concatenate([np.where(np.array(p) < 0, -1, np.array(p) + s) for p, s in zip(parents, starts)])
        depth = np.zeros(len(self.parent), int)
        for i, p in enumerate(self.parent):
            depth[i] = depth[p] + 1 if p >= 0 else 0
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:]

    def marginals(self, node: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Log probabilities of the labels, probabilities of (parent, own) label pairs, and log of the total weight.

        ``node`` has a log potential for each label, ``edge`` one for each pair with the parent.
        """
        below, up = node.copy(), np.zeros_like(node)
        for level in reversed(self.levels):
            up[level] = np.logaddexp(*(edge[level] + below[level][:, None, :]).transpose(2, 0, 1))
            np.add.at(below, self.parent[level], up[level])
        belief = below.copy()
        pair = np.zeros((len(node), 2, 2))
        for level in self.levels:
            rest = belief[self.parent[level]] - up[level]
            joint = rest[:, :, None] + edge[level] + below[level][:, None, :]
            belief[level] = np.logaddexp(joint[:, 0], joint[:, 1])
            pair[level] = np.exp(joint - np.logaddexp(*belief[level].T)[:, None, None])
        weight = np.logaddexp(*belief.T)
        return belief - weight[:, None], pair, float(weight[self.roots].sum())


def _potentials(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From features: a score for label 1, and a score for each pair with the parent's label."""
    node = np.zeros((len(x), 2))
    node[:, 1] = x @ weights[0]
    return node, (x @ weights[1:].T).reshape(-1, 2, 2)


def _labelled(html: str) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Features, parents and labels of a page whose main text is marked; the marks themselves go."""
    marked = Page(html)
    plain = Page(re.sub(r"</?x-(main|not)>", "", html))
    label, labels = [0], []
    for i, tag in enumerate(marked.tags):
        inside = label[marked.parents[i]] if i else 0
        label[i:] = [1 if tag == "x-main" else 0 if tag == "x-not" else inside]
        if not tag.startswith("x-"):
            labels.append(label[i])
    return block_features(plain), plain.parents, np.array(labels)


@lru_cache(maxsize=1)
def fit_main_text() -> np.ndarray:
    """Weights of the model, from the labelled pages."""
    features, parents, labels = zip(*map(_labelled, labelled_pages()))
    x, y, forest = np.concatenate(features).astype(float), np.concatenate(labels), Forest(list(parents))
    has_parent = forest.parent >= 0
    seen = np.zeros((len(x), 4))
    seen[np.flatnonzero(has_parent), 2 * y[forest.parent[has_parent]] + y[has_parent]] = 1
    weights = np.zeros((5, x.shape[1]))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        belief, pair, _ = forest.marginals(*_potentials(x, weights))
        wrong = np.column_stack([y - np.exp(belief[:, 1]), seen - pair.reshape(-1, 4)])
        gradient = wrong.T @ x / len(x) - 1e-4 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights = weights + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def extract(htmls: list[str], weights: np.ndarray) -> list[str]:
    """The main text of each page: its blocks in order, with single blanks."""
    pages = [Page(h) for h in htmls]
    if not pages:
        return []
    forest = Forest([p.parents for p in pages])
    belief, _, _ = forest.marginals(*_potentials(np.concatenate([block_features(p) for p in pages]), weights))
    texts = []
    for page, start in zip(pages, forest.roots):
        keep, last, parts = belief[start : start + len(page.tags), 1] > np.log(0.5), -1, []
        for block, text, _ in page.pieces:
            if block != last:
                parts.append(" ")
            if keep[block]:
                parts.append(text)
            last = block
        texts.append(" ".join("".join(parts).split()))
    return texts


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each whole page: ``page_id``, ``url`` and ``text``, empty if there is none.

    Character references are decoded; NULL and empty pages give an empty text.
    """
    weights = fit_main_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = extract([h or "" for h in batch.column(2).to_pylist()], weights)
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    )
    return rows.mapInArrow(run, "page_id long, url string, text string")
