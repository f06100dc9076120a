"""A prefix trie of conversations, built from its deepest turns upwards.

Conversations that begin with the same turns share the nodes of these turns. The trie is
never walked from the root: conversations start as nodes at their full depth, and the
deepest nodes lose their last turn, which makes them meet at their parents, together with the
conversations that end there. Counts and sums are added up on the way, so each node is
found and finished in one step.

A subtree of bounded size is peeled within one task, however deep it is. Prefixes shared by
more turns than that wait: what is left of the subtrees below them is summed up by Spark,
and the next round peels these sums like conversations. So the rounds grow with
the logarithm of the number of turns, and no task ever holds all conversations of a common prefix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.grouping import map_groups
from fieldops.llm.staging import broadcast_if_small, stage

PEEL_TURNS = 20_000     # below a node that one task peels
COMMON_PREFIXES = 1_000_000     # with more than that below them, broadcast at most (24 MB)
ID_RUN = 12             # bits: ids listed together before a node's list is digested

PATHS = "conv_id long, node binary, path array<binary>, sizes array<long>"
SUMS = "convs long, children long, leaves long, saved long, least long, ends string"
ITEMS = f"node binary, path array<binary>, sizes array<long>, {SUMS}"
NODES = f"depth int, parent long, path array<binary>, sizes array<long>, {SUMS}"

_PATH, _SIZES = pa.list_(pa.binary()), pa.list_(pa.int64())
_SUMS = [("convs", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()),
         ("least", pa.int64()), ("ends", pa.string())]


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every prefix of a conversation by a digest chained over its turns; the root's name is empty."""
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            path = [b""]
            for turn in turns:
                path.append(blake2b(path[-1] + turn, digest_size=16).digest())
            paths.append(path)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array([p[-1] for p in paths], pa.binary()), pa.array(paths, _PATH), batch["sizes"]],
            names=["conv_id", "node", "path", "sizes"])


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, from runs of its ids in ascending order.

    The digest takes one run after the other, so a conversation that exists a billion times fits.
    """
    schema = pa.schema([("node", pa.binary()), ("path", _PATH), ("sizes", _SIZES), *_SUMS])
    row, ends = None, sha256()
    for batch in batches:
        done = []
        for run in batch.to_pylist():
            if row is not None and run["node"] == row["node"]:
                row["convs"] += run["convs"]
                ends.update(b",")
            else:
                if row is not None:
                    done.append(row | {"ends": ends.hexdigest()})
                row, ends = run | {"children": 0, "leaves": 0, "saved": 0}, sha256()
            ends.update(run["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if row is not None:
        yield pa.RecordBatch.from_pylist([row | {"ends": ends.hexdigest()}], schema)


def _peel(table: pa.Table) -> pa.Table:
    """All nodes of whole subtrees, each from its deepest nodes up to its ``top``.

    A top's row also holds the path of its parent, for which its sums are meant.
    """
    items = table.to_pylist()
    levels: dict[int, dict[bytes, dict]] = defaultdict(dict)

    def merge(depth: int, item: dict, children: int, more: dict) -> None:
        node = levels[depth].setdefault(item["path"][depth], {
            "item": item, "convs": 0, "children": 0, "leaves": 0, "saved": 0, "least": more["least"], "ends": None})
        for name in ("convs", "leaves", "saved"):
            node[name] += more[name]
        node["children"] += children
        node["least"] = min(node["least"], more["least"])

    for item in items:
        depth = len(item["path"]) - 1
        merge(depth, item, item["children"], item)
        levels[depth][item["node"]]["ends"] = item["ends"]
    for depth in range(max(levels, default=-1), -1, -1):
        for node in levels[depth].values():
            item = node["item"]
            node["leaves"] = node["leaves"] if node["children"] else 1
            node["saved"] += (node["convs"] - 1) * item["sizes"][depth]
            if depth > item["cut"]:
                merge(depth - 1, item, 1, node)
    rows = []
    for depth, level in levels.items():
        for node in level.values():
            item, top = node["item"], node["item"]["cut"] == depth
            above = top and depth > 0
            rows.append(node | {
                "depth": depth, "parent": item["above"] if top else levels[depth - 1][item["path"][depth - 1]]["least"],
                "path": item["path"][:depth] if above else None, "sizes": item["sizes"][:depth] if above else None})
    return pa.Table.from_pylist(rows, pa.schema([
        ("depth", pa.int32()), ("parent", pa.int64()), ("path", _PATH), ("sizes", _SIZES), *_SUMS]))


def _distinct(conversations: DataFrame) -> DataFrame:
    """One item per distinct conversation, with the digest of the ids that it has."""
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = lambda t: F.unhex(F.sha2(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256))
    paths = (conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, digest).alias("turns"),
        F.concat(F.array(F.lit(0).cast("long")), F.transform(turns, lambda t: F.length(text(t)).cast("long"))).alias("sizes"))
        .mapInArrow(_prefixes, PATHS))
    listed = (paths.groupBy("node", F.shiftright("conv_id", ID_RUN).alias("run"))
              .agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.collect_set("conv_id").alias("ids"))
              .select("node", "run", "path", "sizes", F.size("ids").cast("long").alias("convs"), F.array_min("ids").alias("least"),
                      F.array_join(F.transform(F.array_sort("ids"), lambda i: i.cast("string")), ",").alias("ids")))
    return listed.repartition("node").sortWithinPartitions("node", "run").mapInArrow(_ended, ITEMS)


def _with_tops(items: DataFrame) -> DataFrame:
    """``items`` with the ``cut``: how many of its prefixes, from the root, have too much below them for one task."""
    prefixes = items.select("node", "least", (F.size("path") - 1).alias("depth"), F.posexplode("path").alias("at", "prefix"))
    heavy = (prefixes.groupBy("prefix").agg(F.sum(F.col("depth") - F.col("at")).alias("turns"), F.min("least").alias("above"))
             .filter(F.col("turns") > PEEL_TURNS).drop("turns"))
    heavy = stage(heavy, "common-prefixes")
    # Every conversation has the root among its prefixes, so a join that deals prefixes out would gather them all.
    cuts = (prefixes.select("node", "at", "prefix").join(broadcast_if_small(heavy, heavy.count(), COMMON_PREFIXES), "prefix").groupBy("node")
            .agg(F.count("*").cast("int").alias("cut"), F.max_by("above", "at").alias("above")))
    return items.join(cuts, "node", "left").withColumn("cut", F.coalesce("cut", F.lit(0)))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the prefix trie of ``conversations``.

    ``conversations`` has ``conv_id`` (a whole number) and ``turns``, an array of structs with
    ``role`` and ``text``; other columns are ignored. A NULL role or text counts as empty,
    a NULL array as no turns. Returns per node: ``conv_id`` (the smallest id of a
    conversation that begins with the node's turns), ``depth``, ``parent_conv_id``, ``n_convs``
    (such conversations), ``n_children``, ``n_leaves`` (below or at the node), ``saved_tokens``
    (characters that sharing saves at the node and below) and ``ends_sha256`` (of the ids that end
    here, ascending, joined by commas).

    Rows equal in id and turns count once; an id with different turns counts as several
    conversations. Rows without an id take no part. An empty table has no root.
    """
    items, found = stage(_distinct(conversations), "conversations"), []
    while not items.isEmpty():
        placed = stage(_with_tops(items), "placed-conversations")
        ready = placed.filter(F.col("cut") < F.size("path")).withColumn("top", F.get("path", F.col("cut")))
        nodes = stage(map_groups(ready, ["top"], _peel, NODES), "trie-nodes")
        found.append(nodes)
        stripped = nodes.filter("path IS NOT NULL").select(
            F.element_at("path", -1).alias("node"), "path", "sizes", "convs", F.lit(1).cast("long").alias("children"),
            "leaves", "saved", "least", F.lit(None).cast("string").alias("ends"))
        waiting = placed.filter(F.col("cut") >= F.size("path")).select(stripped.columns)
        items = stage(stripped.unionByName(waiting).groupBy("node").agg(
            F.first("path").alias("path"), F.first("sizes").alias("sizes"),
            *(F.sum(c).alias(c) for c in ("convs", "children", "leaves", "saved")),
            F.min("least").alias("least"), F.max("ends").alias("ends")), "stripped-conversations")
    nodes = conversations.sparkSession.createDataFrame([], NODES)
    for table in found:
        nodes = nodes.unionByName(table)
    return nodes.select(
        F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("convs").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
