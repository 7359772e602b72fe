"""Approximate nearest neighbours by inner product, from stable random projections.

Vectors are projected to a few dimensions with a normal (2-stable) matrix and indexed
by a kd-tree.  A query verifies vectors in order of their projected distance; the
ratio of projected to true squared distance follows a chi-square law, which tells when
anything still unseen is unlikely to be nearer than what was found (Sun et al., 2014).
One more coordinate makes all vectors of a tree equally long, so that the largest
inner product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorfold.llm.common import drawn

DIMENSIONS = 8
CERTAINTY = 0.98
LEAF = 64
TREE_ROWS = 2048
QUERY_ROWS = 1024
PILOT_ROWS = 8192
HIT = "query_id long, vec_id long, score double"


def chi_square(x: np.ndarray, freedom: int = DIMENSIONS) -> np.ndarray:
    """Distribution function of the chi-square law with an even number of degrees of freedom."""
    terms = sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
    return 1 - np.exp(-x / 2) * terms


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest scores of each row with their ids, ties by smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class Tree:
    """kd-tree over the projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        squares = (vectors**2).sum(axis=1)
        self.longest = squares.max()
        self.matrix = np.random.default_rng(7).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
        level = np.sqrt(np.maximum(self.longest - squares, 0))
        points = np.column_stack([vectors, level]) @ self.matrix
        leaves = [np.arange(len(ids))]
        while len(leaves[0]) > LEAF:
            halves = []
            for leaf in leaves:
                widest = np.ptp(points[leaf], axis=0).argmax()
                leaf = leaf[np.argsort(points[leaf, widest], kind="stable")]
                halves += [leaf[:(len(leaf) + 1) // 2], leaf[(len(leaf) + 1) // 2:]]
            leaves = halves
        self.low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        # rows are kept leaf after leaf, so that a leaf is one piece of the matrix
        order, sizes = np.concatenate(leaves), np.array([len(leaf) for leaf in leaves])
        self.ids, self.vectors = ids[order], vectors[order]
        place = np.arange(sizes.max())
        self.leaves = np.where(place < sizes[:, None], (np.cumsum(sizes) - sizes)[:, None] + place, -1)

    def _products(self, queries: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Inner products of queries with the leaves `near` them, and NaN elsewhere and in a last column."""
        found = np.full((len(queries), len(self.ids) + 1), np.nan)
        for asked, leaf in zip(near.T, self.leaves):
            rows = slice(leaf[0], leaf.max() + 1)
            found[asked, rows] = queries[asked] @ self.vectors[rows].T
        return found

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """k nearest vectors of each query with a score of `floor` or more; -1 where there are fewer.

        A matrix product rounds by the place of a row, so it only tells which vectors may count.
        Their scores are summed up one by one: equal vectors get equal scores.
        """
        points, squares = queries @ self.matrix[:-1], (queries**2).sum(axis=1)
        gap = np.maximum(np.maximum(self.low - points[:, None], points[:, None] - self.high), 0)
        gap = (gap**2).sum(axis=2)

        def unsettled(gap: np.ndarray, squares: np.ndarray, least: np.ndarray) -> np.ndarray:
            """Whether leaves at a projected distance may well hold a score of `least`."""
            ratio = gap / np.maximum(squares + self.longest - 2 * least, 1e-12)
            return chi_square(np.minimum(ratio, 1e3)) < CERTAINTY

        def exact(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            score = (self.vectors[row] * queries[query]).sum(axis=1)
            score[(self.ids[row] == query_ids[query]) | (score < floor[query])] = -np.inf
            return score

        rough = self._products(queries, unsettled(gap, squares[:, None], floor[:, None]))
        rounding = queries.shape[1] * np.finfo(float).eps * np.sqrt(squares * self.longest)
        ids = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf)

        # with fewer than k hits nothing rises above the floor, so all of them count
        may = rough >= (floor - rounding)[:, None]
        many = may.sum(axis=1) >= k
        query, row = np.nonzero(may & ~many[:, None])
        place = np.arange(len(query)) - np.searchsorted(query, query)
        ids[query, place], scores[query, place] = self.ids[row], exact(query, row)

        order = gap.argsort(axis=1, kind="stable")
        gap = np.take_along_axis(gap, order, 1)
        live = np.flatnonzero(many)
        for step in range(len(self.leaves)):
            least = np.maximum(scores[live, -1], floor[live])
            going = unsettled(gap[live, step], squares[live], least)
            live, least = live[going], least[going]
            if not len(live):
                break
            leaf = self.leaves[order[live, step]]
            at, place = np.nonzero(rough[live[:, None], leaf] >= (least - rounding[live])[:, None])
            found = np.full(leaf.shape, -np.inf)
            found[at, place] = exact(live[at], leaf[at, place])
            ids[live], scores[live] = best(np.hstack([ids[live], self.ids[leaf]]),
                                           np.hstack([scores[live], found]), k)
        ids[np.isinf(scores)] = -1
        return ids, scores


def usable(vector: str | Column) -> Column:
    """Whether a vector has a length: not null, not zero, and all its components finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hits(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    real = ids.ravel() >= 0
    real &= ~np.isinf(scores.ravel())
    return pd.DataFrame({"query_id": np.repeat(query_ids, ids.shape[1])[real],
                         "vec_id": ids.ravel()[real], "score": scores.ravel()[real]})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def _pilot(ids: np.ndarray, vectors: np.ndarray, k: int):
    """First hits of each query among a few vectors, all compared, as a floor for the search."""
    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches if len(ids) else ():
            for at in range(0, len(batch), 256):
                own, query = batch["vec_id"].to_numpy()[at:at + 256], _matrix(
                    batch["vector"].iloc[at:at + 256])
                rough = query @ vectors.T
                rough[own[:, None] == ids] = -np.inf
                some = np.argpartition(-rough, min(2 * k, len(ids) - 1), axis=1)[:, :2 * k]
                exact = (vectors[some] * query[:, None]).sum(axis=2)
                exact[np.isinf(np.take_along_axis(rough, some, 1))] = -np.inf
                yield _hits(own, *best(ids[some], exact, k))

    return hits


def _search(k: int):
    """Hits within units, which arrive whole and in order: vectors first, then their queries."""
    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit, held, tree = None, [], None
        for batch in batches:
            for (name, asks), rows in batch.groupby(["unit", "asks"]):
                if name != unit:
                    unit, held, tree = name, [], None
                if not asks:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if tree is None:
                    known = pd.concat(held)
                    tree = Tree(known["vec_id"].to_numpy(), _matrix(known["vector"]))
                for at in range(0, len(rows), 256):
                    some = rows.iloc[at:at + 256]
                    own = some["vec_id"].to_numpy()
                    yield _hits(own, *tree.search(own, _matrix(some["vector"]),
                                                  some["floor"].to_numpy(), k))

    return hits


def nearest(vectors: DataFrame, asks: Column, k: int = 20, tree_rows: int = TREE_ROWS,
            query_rows: int = QUERY_ROWS, pilot_rows: int = PILOT_ROWS) -> DataFrame:
    """The k vectors with the largest inner product with each query, other than itself.

    `vectors` has vec_id and vector; rows for which `asks` holds are the queries, and
    all rows are candidates.  Vectors that are null, zero or not finite take no part, and
    only vectors of one length are compared.  Every tree of about `tree_rows` vectors meets every
    block of about `query_rows` queries, so no task grows with the table.  A pilot of
    about `pilot_rows` vectors, the only rows sent to the Spark driver, gives each query a floor
    that its search has to beat.  Returns query_id, rank (from 1), vec_id and score, in
    double precision; ties go to the smaller vec_id, and repeated ids count once.
    """
    # single-precision vectors move as they are, in half the room, and are widened where they are compared
    single = vectors.schema["vector"].dataType.simpleString() == "array<float>"
    rows = vectors.filter(usable("vector")).select(
        "vec_id", F.col("vector").cast("array<float>" if single else "array<double>").alias("vector"),
        F.size("vector").alias("length"), F.coalesce(asks, F.lit(False)).alias("asks"))
    found = []
    for length, total, asking in rows.groupBy("length").agg(
            F.count("*"), F.count_if("asks")).collect():
        same = rows.filter(F.col("length") == length)
        pilot = (same.filter(drawn(pilot_rows / total, "vec_id")).select("vec_id", "vector")
                 .dropDuplicates(["vec_id"]).collect())
        first = same.filter("asks").select("vec_id", "vector").mapInPandas(
            _pilot(np.array([r.vec_id for r in pilot]), np.array([r.vector for r in pilot]), k), HIT)
        floors = first.groupBy("query_id").agg(
            F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        trees, blocks = math.ceil(total / tree_rows), max(1, math.ceil(asking / query_rows))
        place = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        known = same.select("vec_id", "vector", F.lit(False).alias("asks"),
                            F.lit(0.0).alias("floor"), place(trees, "tree").alias("tree"),
                            every(blocks).alias("block"))
        wanted = (same.filter("asks").join(floors, F.col("vec_id") == F.col("query_id"), "left")
                  .select("vec_id", "vector", F.lit(True).alias("asks"),
                          F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
                          every(trees).alias("tree"), place(blocks, "block").alias("block")))
        units = known.unionByName(wanted).withColumn("unit", F.col("tree") * blocks + F.col("block"))
        found.append(first.union(
            units.select("unit", "asks", "vec_id", "vector", "floor").repartition("unit")
            .sortWithinPartitions("unit", "asks").mapInPandas(_search(k), HIT)))
    if not found:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    hits = reduce(DataFrame.union, found).groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
