"""Near-duplicate vectors by lattice hashing.

Random projections take a vector to points in eight dimensions, each of which is decoded to
its nearest point of the E8 lattice. The lattice points together name a cell. Similar vectors
often lie in one cell, and nearly always in one of the cells next to each other's, so a vector is
entered into the few cells nearest to it, in several tables of other projections.

Vectors that meet in a cell and agree in most signs of further projections form clusters.
Every link lies inside a cluster, where cosines are computed in full, block by block. What leaves
a task is one row per vector, never its pairs, so thousands of near copies stay cheap to return.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.components import connected_components
from fieldops.llm.grouping import in_blocks, map_groups, runs
from fieldops.llm.staging import stage

SKETCH_BITS = 128
MOST_DIFFERENT = 26         # sign bits: at a cosine of 0.98, 8 differ on average, and more than 26 in 34 of a billion pairs
BLOCK_ROWS = 1024           # of one group compared at once


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2)
             for a in (1, -1) for b in (1, -1)]
    halves = [np.array(signs) / 2 for signs in itertools.product((1, -1), repeat=8) if np.prod(signs) == 1]
    return np.array(pairs + halves)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: whole coordinates or all halves, with an even sum."""
    def even(y: np.ndarray) -> np.ndarray:
        whole = np.rint(y)
        off = y - whole
        rows, worst = np.arange(len(y)), np.abs(off).argmax(1)
        whole[rows, worst] += np.where(whole.sum(1) % 2 != 0, np.where(off[rows, worst] >= 0, 1, -1), 0)
        return whole
    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


@dataclass(frozen=True)
class Lattice:
    """How vectors are hashed.

    With these values 99.99 % of pairs with a cosine of 0.98 meet, and two unrelated vectors in
    about one of 1,000 cases. More ``points`` per cell make cells finer, for more vectors;
    then ``probes`` or ``tables`` have to grow as well.
    """

    tables: int = 2
    probes: int = 8         # cells that a vector is entered into, per table
    points: int = 2         # lattice points that name a cell
    width: float = 2.0      # of the lattice, for projections with a variance of 1
    seed: int = 7

    def projections(self, dimensions: int, columns: int) -> np.ndarray:
        """Random directions, at right angles as far as the dimensions reach."""
        rng = np.random.default_rng([self.seed, dimensions])
        blocks = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-columns // dimensions))]
        return np.concatenate(blocks, axis=1)[:, :columns] * np.sqrt(dimensions)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """For each unit vector the names of its nearest cells in all tables."""
        steps = minimal_vectors()
        flat = unit @ self.projections(unit.shape[1], 8 * self.points * self.tables) / self.width
        names = []
        for table in range(self.tables):
            found, cost = np.full((len(unit), 1), table + 1, np.uint64), np.zeros((len(unit), 1))
            for point in range(self.points):
                x = flat[:, 8 * (table * self.points + point):][:, :8]
                home = nearest_points(x)
                away = 2 - 2 * (x - home) @ steps.T         # how much farther each neighbour is
                near = np.argsort(away, axis=1)[:, :self.probes - 1]
                around = np.concatenate([home[:, None], home[:, None] + steps[near]], axis=1)
                extra = np.concatenate([np.zeros((len(x), 1)), np.take_along_axis(away, near, 1)], axis=1)
                found = _named(found[:, :, None], around[:, None]).reshape(len(x), -1)
                cost = (cost[:, :, None] + extra[:, None]).reshape(len(x), -1)
                best = np.argsort(cost, axis=1, kind="stable")[:, :self.probes]
                found, cost = np.take_along_axis(found, best, 1), np.take_along_axis(cost, best, 1)
            names.append(found)
        return np.concatenate(names, axis=1)

    def sketch(self, unit: np.ndarray) -> np.ndarray:
        """The signs of further projections, as two 64-bit numbers."""
        skip = 8 * self.points * self.tables
        signs = unit @ self.projections(unit.shape[1], skip + SKETCH_BITS)[:, skip:] > 0
        return np.packbits(signs, axis=1).view(np.uint64)


def _named(name: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Hash lattice points, whose doubled coordinates are whole, into the names of cells."""
    name = np.broadcast_to(name, np.broadcast_shapes(name.shape, points.shape[:-1])).copy()
    for i in range(8):
        name = (name ^ (2 * points[..., i]).astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(32)
    return name


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hashed(lattice: Lattice):
    """The sketch and cells of each vector; those of other lengths lie in other cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                unit = _vectors(rows["vector"])
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                signs, cells = lattice.sketch(unit), lattice.cells(unit) ^ np.uint64(length)
                offsets = pa.array(np.arange(len(cells) + 1) * cells.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows["vec_id"], rows["label"], rows["mark1"], rows["mark2"],
                     *(pa.array(np.ascontiguousarray(signs[:, i]).view(np.int64)) for i in (0, 1)),
                     pa.ListArray.from_arrays(offsets, pa.array(cells.ravel().view(np.int64)))],
                    names=["vec_id", "label", "mark1", "mark2", "sign1", "sign2", "cells"])
    return run


def _least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first one that it reaches over the links ``a``-``b``."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        then = first.copy()
        np.minimum.at(then, a, low)
        np.minimum.at(then, b, low)
        then = then[then]
        if (then == first).all():
            return first
        first = then


def _blocks(table: pa.Table, *keys: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each group of at least two rows, and which of its pairs count: the rows of two blocks meet only across."""
    low, high, own = (table[c].to_numpy() for c in ("low", "high", "own"))
    for a, b in runs(*(table[k].to_numpy() for k in keys), low, high):
        if b - a > 1:
            mine = own[a:b]
            yield a, b, (mine[:, None] != mine if low[a] != high[a] else ~np.eye(b - a, dtype=bool))


def _met(table: pa.Table) -> pa.Table:
    """Links between vectors of a cell with similar signs: as few as connect them."""
    ids = table["vec_id"].to_numpy()
    signs = np.stack([table[c].to_numpy().view(np.uint64) for c in ("sign1", "sign2")], axis=1)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for a, b, counts in _blocks(table, "cell"):
        different = np.bitwise_count(signs[a:b, None] ^ signs[None, a:b]).sum(2, dtype=np.int64)
        x, y = np.nonzero((different <= MOST_DIFFERENT) & counts)
        first = _least_linked(b - a, x, y)
        linked = np.flatnonzero(first != np.arange(b - a))
        left.append(ids[a + first[linked]])
        right.append(ids[a + linked])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def _linked(cosine: float):
    """How many vectors each vector of a cluster is linked with, and one that connects it."""
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        links, least = np.zeros(len(ids), np.int64), ids.copy()
        lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
        for a, b, counts in _blocks(table, "cluster"):
            for length in np.unique(lengths[a:b]):
                rows = np.flatnonzero(lengths[a:b] == length)
                vectors = _vectors(table["vector"].take(pa.array(a + rows)))
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                near = (vectors @ vectors.T >= cosine) & counts[np.ix_(rows, rows)]
                links[a + rows] = near @ copies[a + rows]
                least[a + rows] = ids[a + rows][_least_linked(len(rows), *np.nonzero(near))]
        return pa.table({"vec_id": ids, "links": links, "least": least})
    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, lattice: Lattice = Lattice()) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of at least ``cosine``.

    Reads ``vec_id`` (a whole number), ``label`` and ``vector`` (an array of floating-point
    numbers). Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, its own included) and ``kept``, true
    for the one of a group that has this id.

    A vector that is NULL, empty, zero or holds a NULL or a number that is not finite, and one with a NULL
    label or id, is linked with nothing. Only vectors of equal length are compared. Equal vectors are
    compared as one. Each row counts as a vector, also when its id repeats; all rows of an id that
    is kept are kept. ``MOST_DIFFERENT`` fits cosines of 0.98 and more.
    """
    if cosine < 0.98:
        raise ValueError(f"the signs and cells are made for cosines of at least 0.98, not {cosine}")
    label = F.col("label").cast("string")
    usable = _usable(F.col("vector")) & F.col("vec_id").isNotNull() & label.isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"),
                          F.col("vector").cast("array<double>").alias("vector"),
                          F.when(usable, F.xxhash64("label", "vector")).alias("mark1"),
                          F.when(usable, F.xxhash64("vector", "label")).alias("mark2"))
    whole = rows.filter("mark1 IS NOT NULL")
    hashed = whole.mapInArrow(_hashed(lattice), "vec_id long, label string, mark1 long, mark2 long, sign1 long, sign2 long, cells array<long>")
    different = stage(hashed.groupBy("mark1", "mark2").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in ("label", "sign1", "sign2", "cells"))), "different-vectors")

    entered = different.select("vec_id", "sign1", "sign2", F.explode("cells").alias("cell"), "label").select(
        "vec_id", "sign1", "sign2", F.xxhash64("label", "cell").alias("cell"))
    met = map_groups(in_blocks(entered, "cell", "vec_id", BLOCK_ROWS), ["cell", "low", "high"], _met, "a long, b long")
    clusters = stage(connected_components(met).withColumnRenamed("component", "cluster"), "vector-clusters")

    members = (different.join(clusters, F.col("vec_id") == F.col("node")).select("mark1", "mark2", "cluster", "copies"))
    compared = whole.join(members, ["mark1", "mark2"]).groupBy("mark1", "mark2", "cluster", "copies").agg(
        F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"))
    links = stage(map_groups(in_blocks(compared, "cluster", "vec_id", BLOCK_ROWS), ["cluster", "low", "high"],
                             _linked(cosine), "vec_id long, links long, least long"), "vector-links")
    groups = connected_components(links.select("vec_id", "least"))
    found = (links.groupBy("vec_id").agg(F.sum("links").alias("links"))
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left"))
    told = different.select("mark1", "mark2", "vec_id", "copies").join(found, "vec_id", "left").select(
        "mark1", "mark2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    result = rows.drop("vector", "label").join(told, ["mark1", "mark2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
