"""The manifest's trees, paths and roots against a plain construction."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldops.llm import merkle_manifest as manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root over ``leaves`` and each leaf's siblings as (left, right) per level."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i:i + 3] for i in range(0, len(leaves), 3)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *path] for run, path in zip(runs, above) for k in range(len(run))]


def expected(rows):
    """(doc_id, leaf) -> (subroot, root, path) of (doc_id, source, leaf) rows with unique ids."""
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {}
    for source in sources:
        own = sorted((i, leaf) for i, s, leaf in rows if s == source)
        subtrees[source] = own, *tree([leaf for _, leaf in own])
    root, tops = tree([subtrees[s][1] for s in sources])
    return {i: (leaf, subroot, root, path + top) for (own, subroot, paths), top in zip(subtrees.values(), tops)
            for (i, leaf), path in zip(own, paths)}


def found(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("place", F.lit("x"))
    return manifest.merkle_manifest(leaves).withColumn("end", manifest.folded(F.col("row.leaf"), F.col("path"))).collect()


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 1, None: 4}, {"é": 730, "z": 729, "": 2, "Z": 100, None: 1}])
def test_every_path_leads_to_the_root(spark, sizes):
    rng = random.Random(5)
    ids = rng.sample(range(-9000, 90_000), sum(sizes.values()))
    rows = [(ids.pop(), source, digest(str(len(ids)))) for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    wanted = expected(rows)
    got = found(spark, rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.row.leaf, r.subroot, r.root, [tuple(at) for at in r.path]) == wanted[r.row.doc_id]
        assert r.end == r.root and r.row.place == "x"


def test_rows_that_repeat_or_lack_an_id_follow_the_others(spark):
    rows = [(7, "a", digest("1")), (7, "a", digest("0")), (7, "a", digest("0")), (9, "a", digest("2")),
            (None, "a", digest("3")), (None, "a", digest("4")), (1, "b", digest("5")), (None, None, digest("6"))]
    least, most = sorted([digest("0"), digest("1")])
    own = sorted([least, most, digest("0")])
    order = [own[0], digest("2"), *own[1:], *sorted([digest("3"), digest("4")])]
    subroot, _ = tree(order)
    root, _ = tree([digest("6"), subroot, digest("5")])
    got = found(spark, rows)
    assert len(got) == len(rows)
    assert {r.root for r in got} == {r.end for r in got} == {root}
    assert {r.subroot for r in got if r.row.source == "a"} == {subroot}


def test_digest_tells_null_from_text_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, None, "é:-")], "a long, b string, c string")
    assert row.select(manifest.content_digest([F.col(c) for c in "abc"])).first()[0] == digest("2:12", "-", "4:é:-")


def test_empty_table(spark):
    assert found(spark, []) == []
