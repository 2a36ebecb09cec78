"""Approximate nearest neighbours by largest inner product, with early abandoning.

Vectors get one more component that gives all of them the same length, so the largest
inner product is the smallest distance.  A random rotation then spreads every vector's
length evenly over its components.  Vectors lie in lists around trained centres, and a
query probes the nearest lists: first the nearest one, which shows how near a candidate
must be, then the others, which return only what is nearer.  Within a list, distances
grow by blocks of rotated components; a candidate whose partial distance already makes a
place among the nearest improbable is dropped before its other components are read
(ADSampling, Gao and Long, 2023).  What remains is ranked by exact inner products of the
original vectors.

Equal vectors are searched as one, with the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shiftwatch.llm.scratch import Scratch

MAX_FIT_VECTORS = 20_000
#: Lists for n vectors: this share of the root of n, so that lists and their number grow alike.
LISTS = 0.25
MAX_LISTS = 1024
BLOCK = 2048
QUERIES_AT_ONCE = 512
COLUMNS = 16
DOUBT = 2.5
#: Share of pairs from which on only they are compared further.
FEW = 0.05
#: Share of the true neighbours of sampled vectors that the probed lists must hold.
AIM = 0.95


@dataclass
class Index:
    """Rotation, list centres and the number of lists a query probes; of bounded size."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def place(self, vectors: np.ndarray, as_query: bool = False) -> np.ndarray:
        """Vectors or queries with the length component, rotated."""
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        rest = np.zeros(len(vectors)) if as_query else np.sqrt(np.maximum(self.longest**2 - squares, 0))
        return (np.column_stack([vectors, rest]) @ self.rotation).astype(np.float32)

    def nearest_lists(self, placed: np.ndarray, n: int) -> np.ndarray:
        gaps = (self.centres**2).sum(axis=1)[None, :] - 2 * placed @ self.centres.T
        return np.argsort(gaps, axis=1, kind="stable")[:, :n]


def fit_index(sample: np.ndarray, longest: float, n_vectors: int, k: int) -> Index:
    """Centres by k-means, and as many probes as find AIM of the sample's own neighbours."""
    random = np.random.default_rng(7)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    index = Index(longest, rotation, np.zeros((1, size), np.float32), 1)
    placed = index.place(sample)
    lists = int(min(MAX_LISTS, max(1, LISTS * np.sqrt(n_vectors)), len(sample)))
    index.centres = placed[random.choice(len(placed), lists, replace=False)]
    for _ in range(8):
        own = index.nearest_lists(placed, 1)[:, 0]
        sums = np.zeros((lists, size))
        np.add.at(sums, own, placed)
        held = np.bincount(own, minlength=lists)[:, None]
        index.centres = np.where(held > 0, sums / np.maximum(held, 1), index.centres).astype(np.float32)
    own = index.nearest_lists(placed, 1)[:, 0]
    tried = random.choice(len(sample), min(200, len(sample)), replace=False)
    likeness = sample[tried].astype(np.float64) @ sample.T
    best = np.argsort(-likeness, axis=1)[:, : k + 1]
    order = np.argsort(index.nearest_lists(index.place(sample[tried], True), lists), axis=1)
    needed = np.sort(np.take_along_axis(order, own[best], axis=1).ravel()) + 1
    index.probes = int(needed[min(len(needed) - 1, int(AIM * len(needed)))])
    return index


def search_block(
    index: Index, vectors: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Rows of queries, rows of their up to ``k`` nearest vectors, and exact inner products.

    ``floors`` has the least inner product that still counts for each query, NaN if any does.
    """
    x, q = index.place(vectors), index.place(queries, True)
    size = x.shape[1]
    squares = (q.astype(np.float64) ** 2).sum(axis=1) + index.longest**2

    def gaps(a: int, b: int) -> np.ndarray:
        """Squared distances of all pairs over some components."""
        own = (q[:, a:b] ** 2).sum(axis=1)[:, None] + (x[:, a:b] ** 2).sum(axis=1)[None, :]
        return own - 2 * q[:, a:b] @ x[:, a:b].T

    done = min(COLUMNS, size)
    partial = gaps(0, done)
    floors = floors.copy()
    new = np.flatnonzero(np.isnan(floors))
    if len(new) and len(x) > k:
        # The k that look nearest so far give a first bound.
        near = np.argpartition(partial[new], k - 1, axis=1)[:, :k]
        floors[new] = np.einsum("qkd,qd->qk", vectors[near].astype(np.float64), queries[new].astype(np.float64)).min(axis=1)
    bound = np.where(np.isnan(floors), np.inf, squares - 2 * floors + 1e-5 * squares)

    def limit(done: int) -> np.ndarray:
        return bound * done / size * (1 + DOUBT / np.sqrt(done)) ** 2 if done < size else bound

    stay = partial <= limit(done)[:, None]
    # While many stay, all pairs at once cost less than picking those that do.
    while done < size and stay.mean() > FEW:
        upto = min(size, done + COLUMNS)
        partial += gaps(done, upto)
        done = upto
        stay &= partial <= limit(done)[:, None]
    i, j = np.nonzero(stay)
    so_far = partial[i, j]
    while done < size:
        upto = min(size, done + COLUMNS)
        so_far = so_far + ((q[i, done:upto] - x[j, done:upto]) ** 2).sum(axis=1)
        done = upto
        stay = so_far <= limit(done)[i]
        i, j, so_far = i[stay], j[stay], so_far[stay]
    score = np.einsum("pd,pd->p", vectors[j].astype(np.float64), queries[i].astype(np.float64))
    enough = ~(score < floors[i])
    i, j, score = i[enough], j[enough], score[enough]
    order = np.lexsort((j, -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    return i[rank < k], j[rank < k], score[rank < k]


def _finder(index: Index, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def find(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=["query_id", "ids", "score"])]
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("first_id")
            stacked, ids = np.stack(vectors["vector"].to_numpy()).astype(np.float32), vectors["ids"].to_numpy()
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                some = queries.iloc[at : at + QUERIES_AT_ONCE]
                asked = np.stack(some["vector"].to_numpy()).astype(np.float32)
                i, j, score = search_block(index, stacked, asked, some["floor"].to_numpy(np.float64), k)
                found.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[i], "ids": ids[j], "score": score}))
        return pd.concat(found[1:] or found)

    return find


def _router(index: Index, probes: int, as_query: bool):
    @F.pandas_udf("array<int>")
    def lists(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        placed = index.place(np.stack(vectors.to_numpy()).astype(np.float32), as_query)
        return pd.Series(list(index.nearest_lists(placed, probes).astype(np.int32)))

    return lists


def _search(listed: DataFrame, routed: DataFrame, index: Index, k: int) -> DataFrame:
    """(query_id, ids, score) of the up to ``k`` nearest vectors in each block of the lists that queries are routed to."""

    def blocks(table: DataFrame) -> Column:
        """Blocks of each list, so that none has many more than BLOCK rows."""
        counts = {r["list"]: r["count"] for r in table.groupBy("list").count().collect()}
        return F.array(*[F.lit(-(-counts.get(i, 0) // BLOCK) or 1) for i in range(len(index.centres))])

    of_vectors, of_queries = F.get(blocks(listed), "list"), F.get(blocks(routed), "list")
    left = listed.withColumn("block", F.pmod(F.xxhash64("first_id"), of_vectors)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), of_queries - 1))
    )
    right = routed.withColumn("part", F.pmod(F.xxhash64("query_id"), of_queries).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), of_vectors.cast("long") - 1))
    )
    keys = ["list", "block", "part"]
    grouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return grouped.applyInPandas(_finder(index, k), "query_id long, ids array<long>, score double")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of largest inner product with each row for which ``is_query`` holds, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors that are NULL, all zero, of another length than most, or that hold a NULL,
    NaN or infinite component take no part.  The index is fitted on at most
    MAX_FIT_VECTORS distinct vectors and covers every row.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    whole = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<float>").alias("vector"),
        is_query.alias("is_query"),
    ).where(
        "vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < float('inf'))"
        " AND exists(vector, x -> x <> 0)"
    )
    lengths = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = scratch.save(whole.where(F.size("vector") == (lengths["n"] if lengths else 0)), "vectors")
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    distinct = scratch.save(
        whole.select("vec_id", "vector")
        .withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("first_id", F.element_at("ids", 1)),
        "distinct",
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, longest = distinct.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = F.xxhash64(F.lit("fit"), "first_id").bitwiseAND((1 << 40) - 1) < int(min(1.0, MAX_FIT_VECTORS / n) * (1 << 40))
    rows = distinct.where(chosen).select("first_id", "vector").toPandas().sort_values("first_id")
    if rows.empty:
        rows = distinct.limit(1).toPandas()
    index = fit_index(np.stack(rows["vector"].to_numpy()).astype(np.float32), longest, n, k)

    listed = distinct.withColumn("list", F.element_at(_router(index, 1, False)("vector"), 1))
    routed = whole.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")
    routed = routed.select("*", F.posexplode(_router(index, index.probes, True)("vector")).alias("turn", "list"))
    listed, routed = scratch.save(listed, "listed"), scratch.save(routed, "routed")

    no_floor = F.lit(None).cast("double").alias("floor")
    nearest = scratch.save(_search(listed, routed.where("turn = 0").select("*", no_floor), index, k + 1), "nearest")
    # Found so far: the least inner product with which a vector still gets among the best.
    best = F.sort_array(F.collect_list("score"), asc=False)
    floors = nearest.groupBy("query_id").agg(F.get(best, F.lit(k)).alias("floor"))
    others = _search(listed, routed.where("turn > 0").join(floors, "query_id", "left"), index, k + 1)
    found = nearest.union(others)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
