"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt into blocks. A block keeps one list per dimension, sorted by
component. For a query the lists are read from their best end, all to the same
depth; every vector met is scored in full; and the search stops once the best
score that an unseen vector could still have is below the k-th found. The best
of all blocks are then merged. With many dimensions most of a block is met before
the bound falls, so the work comes close to scoring every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192    # candidates of one task
BLOCK_QUERIES = 2048    # queries of one task
FIRST_DEPTH = 256


class SortedLists:
    """The vectors of one block with their per-dimension order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` vectors that score highest; ties go to the smaller id."""
        n = len(self.ids)
        up = query > 0
        seen = np.zeros(n, bool)
        seen[np.searchsorted(self.ids, own):np.searchsorted(self.ids, own, "right")] = True
        rows, scores = np.empty(0, np.int64), np.empty(0)
        start, depth = 0, min(n, FIRST_DEPTH)
        while True:
            met = np.zeros(n, bool)
            met[np.where(up, self.rising[::-1][start:depth], self.rising[start:depth])] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            found = self.vectors[new] @ query
            if len(scores) == k:
                new, found = new[found >= scores[-1]], found[found >= scores[-1]]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, found])
            order = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[order], scores[order]
            bound = query @ np.where(up, self.values[n - depth], self.values[depth - 1])
            if depth == n or len(scores) == k and bound < scores[-1]:
                return self.ids[rows], scores
            start, depth = depth, min(n, 2 * depth)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query vector the ``k`` others with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers); scores are
    exact below 2**53. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer than ``k``
    candidates gets them all. Rows with a NULL id, or a vector that is NULL, empty
    or holds a NULL, take no part. Only vectors of equal length are compared. Of
    rows that repeat an id the smallest vector counts.
    """
    usable = (vectors.filter("vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
              .groupBy("vec_id").agg(F.min("vector").alias("vector"))
              .withColumn("length", F.size("vector")))
    total, asked = usable.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, rounds = max(1, math.ceil(total / BLOCK_VECTORS)), max(1, math.ceil(asked / BLOCK_QUERIES))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = usable.select("length", place(blocks).alias("block"), every(rounds).alias("round"), "vec_id", "vector")
    queries = usable.filter(is_query).select(
        "length", every(blocks).alias("block"), place(rounds).alias("round"), "vec_id", "vector")

    def search(here: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if here.num_rows and asking.num_rows:
            lists = SortedLists(here["vec_id"].to_numpy(), _matrix(here))
            for own, query in zip(asking["vec_id"].to_pylist(), _matrix(asking)):
                ids, scores = lists.best(query, own, k)
                found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["length", "block", "round"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (candidates.groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled(embedding: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; NULL if any is NULL or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
