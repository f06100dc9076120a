"""A Merkle manifest of a dataset: one root digest, and a path to it for every row.

The rows of a source are the leaves of its tree, in the order of their ids; the sources'
roots are the leaves of the dataset's tree. Every three neighbours are digested into one
node, level by level, until one is left. Whoever knows the root can check a single row with
the siblings on its path.

No leaf is sorted to find its place. The ids of a source form a bitmap, of which only the
words with a bit are kept, merged from all partitions. A directory of bit counts, per word and per chunk
of words, then answers how many ids come before a given one. With its place known, each
digest drops into a slot of its block, and a task reduces a block by six levels at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.grouping import map_groups, numbered, runs
from fieldops.llm.staging import stage

ARITY = 3
LEVELS = 6                  # that a task reduces at once
BLOCK = ARITY ** LEVELS     # digests in one task's block
CHUNK = 8                   # bits: words of 64 ids in one chunk of the directory
PATH = "array<struct<left:string,right:string>>"


def content_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row's values, each written as its UTF-8 length, ``:`` and text, or as ``-`` if NULL."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to along ``path``."""
    return F.aggregate(path, digest, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on ``path``, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def _reduced(digests: list[str], to_one: bool) -> list[list[str]]:
    """All levels above and with ``digests``: up to a single one, or as many as a block has."""
    levels = [digests]
    while len(levels[-1]) > 1 if to_one else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return levels


def _slots(places: np.ndarray, digests: list[str]) -> list[str]:
    slots = [""] * len(digests)
    for slot, digest in zip((places % BLOCK).tolist(), digests):
        slots[slot] = digest
    return slots


def _climb(table: pa.Table) -> pa.Table:
    trees, blocks, sizes, places = (table[c].to_numpy() for c in ("tree", "block", "size", "place"))
    digests = table["digest"].to_pylist()
    found = []
    for a, b in runs(trees, blocks):
        top = _reduced(_slots(places[a:b], digests[a:b]), sizes[a] <= BLOCK)[-1][0]
        found.append((trees[a], -(-int(sizes[a]) // BLOCK), int(blocks[a]), top))
    return pa.table(dict(zip(("tree", "size", "place", "digest"), map(list, zip(*found)))))


def _descend(table: pa.Table) -> pa.Table:
    """Continue each block's path, which stands in a row of its own, to the block's members."""
    trees, blocks = table["tree"].to_numpy(), table["block"].to_numpy()
    places, sizes = (table[c].fill_null(-1).to_numpy() for c in ("place", "size"))
    digests = table["digest"].to_pylist()
    above, subroots, roots = (table[c] for c in ("path", "subroot", "root"))
    members, counts, lefts, rights, ends = [], [], [], [], []
    for a, b in runs(trees, blocks):
        head = a + int(np.flatnonzero(places[a:b] < 0)[0])
        own = np.delete(np.arange(a, b), head - a)
        slots = (places[own] % BLOCK).tolist()
        levels = _reduced(_slots(places[own], [digests[i] for i in own]), sizes[own[0]] <= BLOCK)
        paths = [[(at["left"], at["right"]) for at in above[head].as_py()]]
        for level in levels[-2::-1]:
            paths = [[("".join(level[i - i % ARITY:i]), "".join(level[i + 1:i - i % ARITY + ARITY])), *paths[i // ARITY]]
                     for i in range(len(level))]
        for slot in slots:
            counts.append(len(paths[slot]))
            lefts += [left for left, _ in paths[slot]]
            rights += [right for _, right in paths[slot]]
        members.append(own)
        ends += [(subroots[head].as_py(), roots[head].as_py())] * len(own)
    rows = table.take(np.concatenate(members))
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
    return pa.table({
        "tree": rows["tree"], "place": rows["place"], "digest": rows["digest"], "row": rows["row"],
        "path": pa.ListArray.from_arrays(offsets, steps),
        "subroot": pa.array([s for s, _ in ends], pa.string()), "root": pa.array([r for _, r in ends], pa.string())})


def _proved(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, size, place, digest, row) with ``path``, ``subroot`` and ``root``.

    ``finish`` gets the trees' top digests and returns them with these columns.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    tops = stage(map_groups(nodes.drop("row"), ["tree", "block"], _climb,
                            "tree string, size long, place long, digest string"), "merkle-tops")
    if tops.filter("size > 1").isEmpty():
        above = finish(tops)
    else:
        above = _proved(tops.withColumn("row", F.struct("place")), finish)
    heads = above.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
    kind = nodes.schema["row"].dataType.simpleString()
    return map_groups(nodes.unionByName(heads, allowMissingColumns=True), ["tree", "block"], _descend,
                      f"tree string, place long, digest string, row {kind}, path {PATH}, subroot string, root string")


def _dataset_tree(subroots: DataFrame) -> DataFrame:
    """Each source's path from its subroot to the dataset's root."""
    leaves = numbered(subroots.select("tree", "digest"), "tree")
    leaves = leaves.select(F.lit("").alias("tree"), F.lit(leaves.count()).cast("long").alias("size"), "place", "digest",
                           F.struct("tree").alias("row"))
    proved = _proved(leaves, lambda top: top.withColumns({
        "path": F.array().cast(PATH), "subroot": F.lit(None).cast("string"), "root": F.col("digest")}))
    return proved.select(F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                         F.col("digest").alias("subroot"), "root")


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id, digest, number, row) with their ``place`` in their tree and its ``size``."""
    word = F.shiftright("id", 6)
    bit, from_bit = (F.expr(f"shiftleft({ones}L, CAST(id & 63 AS INT))") for ones in (1, -1))
    words = stage(rows.filter("id IS NOT NULL").groupBy("tree", word.alias("word"))
                  .agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows")), "id-bitmaps")
    ids = F.bit_count("bits").cast("long")
    chunked = words.withColumn("chunk", F.shiftright("word", CHUNK))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunked.groupBy("tree", "chunk").agg(F.sum(ids).alias("ids"))
              .withColumn("ahead", F.coalesce(F.sum("ids").over(before("tree").orderBy("chunk")), F.lit(0))))
    directory = (chunked.withColumn("near", F.coalesce(F.sum(ids).over(before("tree", "chunk").orderBy("word")), F.lit(0)))
                 .join(chunks.select("tree", "chunk", "ahead"), ["tree", "chunk"])
                 .select("tree", "word", "bits", (F.col("ahead") + F.col("near")).alias("ahead")))
    rank = F.col("ahead") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(from_bit)))
    sizes = rows.groupBy("tree").agg(F.count("*").alias("size"), F.count_if(F.col("id").isNull()).alias("nameless"))

    first, more = rows.filter("id IS NOT NULL"), rows.filter("id IS NULL")
    if not words.filter(F.col("rows") > ids).isEmpty():
        again = (first.groupBy("tree", "id").agg(F.count("*").alias("rows"), F.min(F.struct("digest", "number")).alias("least"))
                 .filter("rows > 1").select("tree", "id", F.col("least.number").alias("kept")))
        marked = first.join(again, ["tree", "id"], "left").withColumn("kept", F.coalesce(F.col("kept") == F.col("number"), F.lit(True)))
        first, more = marked.filter("kept").drop("kept"), more.unionByName(marked.filter("NOT kept").drop("kept"))
    placed = (first.withColumn("word", word).join(directory, ["tree", "word"]).withColumn("place", rank)
              .join(sizes.select("tree", "size"), "tree").select("tree", "size", "place", "digest", "row"))
    if more.isEmpty():
        return placed
    counted = words.groupBy("tree").agg(F.sum(ids).alias("ids"))
    more = numbered(more.withColumn("nameless", F.col("id").isNull()), "tree", "nameless", "id", "digest", "number")
    start = more.groupBy("tree").agg(F.min("place").alias("start"))
    return placed.unionByName(
        more.drop("nameless").join(start, "tree").join(sizes.select("tree", "size"), "tree").join(counted, "tree", "left")
        .select("tree", "size", (F.col("place") - F.col("start") + F.coalesce("ids", F.lit(0))).alias("place"), "digest", "row"))


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Where each leaf stands in the dataset's Merkle tree, with its path to the root.

    ``leaves`` has ``doc_id`` (a whole number), ``source`` and ``leaf`` (a digest in hex);
    further columns come along, whatever their names. Returns ``row`` (the input's columns),
    ``path`` (per level the siblings to the left and right, joined), ``subroot`` (the root of
    the row's source) and ``root``.

    Sources stand in the order of their UTF-8 bytes, a NULL source first. Every row is a leaf:
    where rows of a source repeat an id, the one with the smallest digest has the id's place,
    and the others follow after the last id, ordered by id and digest, then rows
    without an id. An empty table has no root and gives no rows.
    """
    rows = stage(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("id"), F.col("leaf").alias("digest"),
        F.monotonically_increasing_id().alias("number"), F.struct(*(leaves[c] for c in leaves.columns)).alias("row")), "leaves")
    placed = stage(_placed(rows), "placed-leaves")
    return _proved(placed, _dataset_tree).select("row", "path", "subroot", "root")
