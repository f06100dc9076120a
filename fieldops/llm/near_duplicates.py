"""Near duplicates by an exact Jaccard join over word n-grams.

Each text becomes the set of its distinct word n-grams. Two sets of sizes a
and b with a Jaccard similarity of at least t differ in at most
``(1 - t) / (1 + t) * (a + b)`` elements, and that bound is what the partition
signatures use (PartEnum): within a band of similar sizes with at most k
differences, the n-gram domain is hashed into first-level partitions, enough
that several of them hold at most one difference, and each of those into
second-level parts. Leaving out one part in turn gives signatures over subsets
of the parts, and two similar sets always share one. Sets that share a
signature are only candidates: a parity bitmap rejects most wrong ones, and the
n-grams themselves decide the rest, so no link is lost and none is invented.

A group of thousands of near copies is never expanded into pairs. Its members
are first checked against the smallest id that shares a signature, and only
members still in different components are paired afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.components import connected_components
from fieldops.llm.staging import broadcast_if_small, stage

BAND_GROWTH = 1.3           # sizes of one band: from s to about 1.3 s
BITMAP_WORDS = 8            # 512 parity bits per set
LONG_SET = 600              # sets from this size also have a bitmap that grows with them
WORDS_AT_ONCE = 1_000_000   # words hashed together, which bounds a task's memory
BROADCAST_IDS = 1_000_000   # ids, with or without their group, sent to every executor at most (16 MB)

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


@dataclass(frozen=True)
class Threshold:
    """Similarity of at least ``percent`` in 100, over n-grams of ``n`` words."""

    percent: int = 80
    n: int = 5

    def __post_init__(self):
        if not 100 / BAND_GROWTH <= self.percent <= 100 or self.n < 1:
            raise ValueError(f"needs at least {100 / BAND_GROWTH:.0f} percent and one word: {self}")

    def differences(self, sizes: int | np.ndarray) -> int | np.ndarray:
        """Most elements in which two linked sets with ``sizes`` elements together differ."""
        return (100 - self.percent) * sizes // (100 + self.percent)


def ngram_sets(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as sorted 64-bit hashes, and how many each has.

    A-Z count as a-z. A text with fewer than ``n`` words has its whole word
    sequence as the only element; one without words has none.
    """
    split = [t.encode("utf-8", "replace").lower().split() if t else [] for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [w for ws in split for w in ws]
    w = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    grams = np.zeros(len(w), np.uint64)
    for i in range(n):
        end = max(0, len(w) - i)
        grams[:end] = grams[:end] * _GOLDEN + w[i:]
    grams = _mixed(grams)
    sets = []
    for start, count in zip(np.cumsum(counts) - counts, counts):
        if count >= n:
            found = np.sort(grams[start:start + count - n + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif count:
            whole = np.full(1, count, np.uint64)
            for x in w[start:start + count]:
                whole = _mixed(whole * _GOLDEN + x)
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), sizes


def _bands(largest: int) -> np.ndarray:
    """First size of each band, up to one past the band that holds ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1], int(starts[-1] * BAND_GROWTH)) + 1)
    starts.append(max(starts[-1], int(starts[-1] * BAND_GROWTH)) + 1)
    return np.array(starts, np.int64)


def signatures(values: np.ndarray, sizes: np.ndarray,
               threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Partition signatures of non-empty sets, and the set each of them belongs to.

    A set joins its own size band, and the next one too if a set there can
    still be similar. Signatures over no element at all would be shared by
    unrelated sets; they are left out unless a set has so many of them that a
    similar set might share nothing else.
    """
    starts = _bands(int(sizes.max(initial=1)))
    own = np.searchsorted(starts, sizes, "right") - 1
    up = np.flatnonzero(100 * sizes >= threshold.percent * starts[own + 1])
    who = np.concatenate([np.arange(len(sizes)), up])
    band = np.concatenate([own, own[up] + 1])
    last = np.append(starts[1:], 0)[band] - 1
    last = np.where(last < 0, sizes[who], last)
    k = threshold.differences(2 * last)
    parts = np.select([k == 0, k == 1, k <= 24], [1, 4, 3], 2)      # of each first-level partition
    # With more signatures in common than a set has empty ones, similar sets share a telling one.
    filled = starts[band] * np.where(parts == 3, 4 / 3, 1.0) / np.maximum(k, 1)
    empty = k * np.where(parts == 3, 1.5, 1.0) * np.exp(-filled)
    spare = np.where(k <= 5, 1, np.ceil(empty + 4 * np.sqrt(empty) + 1)).astype(np.int64)
    first = np.where(k <= 1, 1, (k + spare + 1) // 2)
    # Similar sets share at least this many signatures.
    sure = np.where(k > first, 2 * first - k, first * parts - k * (parts - 1))

    begin = np.cumsum(sizes) - sizes
    take = np.repeat(begin[who] - (np.cumsum(sizes[who]) - sizes[who]), sizes[who])
    element = values[take + np.arange(len(take))]
    width = first * parts
    offset = np.cumsum(width) - width
    spread = _mixed(element + _GOLDEN) >> np.uint64(33)
    slot = np.repeat(offset, sizes[who]) + (
        spread % np.repeat(width, sizes[who]).astype(np.uint64)).astype(np.int64)
    total = int(width.sum())
    held = np.zeros(total, np.uint64)
    np.add.at(held, slot, element * _MIX)
    count = np.bincount(slot, minlength=total)

    job = np.repeat(np.arange(len(who)), width)
    place = np.arange(total) - offset[job]
    group = place // parts[job]
    heads = np.flatnonzero(place % parts[job] == 0)
    group_of = np.cumsum(place % parts[job] == 0) - 1
    whole = parts[job] == 1
    rest = np.where(whole, held, np.add.reduceat(held, heads)[group_of] - held)
    rest_count = np.where(whole, count, np.add.reduceat(count, heads)[group_of] - count)
    hollow = np.bincount(job[rest_count == 0], minlength=len(who))
    keep = (rest_count > 0) | (hollow >= sure)[job]
    tag = (band[job] * 1_000_003 + group * 4 + place % parts[job]).astype(np.uint64)
    return _mixed(_mixed(rest) + tag * _GOLDEN)[keep] >> np.uint64(16), who[job][keep]


def _long_bitmap(values: np.ndarray) -> list[int] | None:
    """Parity bits of a long set: as many as the first power of two above its size."""
    if len(values) < LONG_SET:
        return None
    width = 1 << len(values).bit_length()
    odd = np.bincount((values % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _slices(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive runs of rows of about ``most`` units of length each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // most)) + 1
    edges = [0, *cuts.tolist(), len(lengths)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def _text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Runs of rows whose texts hold about ``WORDS_AT_ONCE`` words."""
    lengths = sum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(c), 0)).astype(np.int64)
                  for c in columns)
    return _slices(lengths, WORDS_AT_ONCE * 6)


def _described(threshold: Threshold):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _text_slices(batch.column(1)):
                rows = batch.slice(part.start, part.stop - part.start)
                values, sizes = ngram_sets(rows.column(1).to_pylist(), threshold.n)
                full = np.flatnonzero(sizes)
                who = np.repeat(np.arange(len(sizes)), sizes)
                sums = np.zeros((2, len(sizes)), np.uint64)
                bits = np.zeros((len(sizes), BITMAP_WORDS), np.int64)
                begins = np.cumsum(sizes) - sizes
                wide = [_long_bitmap(values[b:b + n]) for b, n in zip(begins.tolist(), sizes.tolist())]
                cuts = np.zeros(len(sizes) + 1, np.int64)
                found = np.empty(0, np.uint64)
                if len(full):
                    heads = begins[full]
                    sums[0, full] = np.add.reduceat(_mixed(values), heads)
                    sums[1, full] = np.add.reduceat(_mixed(values * _GOLDEN), heads)
                    width = 64 * BITMAP_WORDS
                    odd = np.bincount(who * width + (values % np.uint64(width)).astype(np.int64),
                                      minlength=len(sizes) * width) & 1
                    bits = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, BITMAP_WORDS)
                    found, of = signatures(values, sizes[full], threshold)
                    order = np.argsort(of, kind="stable")
                    found = found[order]
                    cuts[1:] = np.cumsum(np.bincount(full[of], minlength=len(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
                     *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(BITMAP_WORDS)), pa.array(wide, pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found.view(np.int64)))],
                    names=["doc_id", "n_shingles", "sum1", "sum2",
                           *(f"bits{i}" for i in range(BITMAP_WORDS)), "wide", "signatures"])
    return run


def _compared(threshold: Threshold):
    """Keep the pairs of texts whose n-gram sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _text_slices(batch.column(2), batch.column(3)):
                rows = batch.slice(part.start, part.stop - part.start)
                sides = []
                for column in (rows.column(2), rows.column(3)):
                    coded = column.dictionary_encode()   # the text of a group's first member repeats
                    values, sizes = ngram_sets(coded.dictionary.to_pylist(), threshold.n)
                    sets = np.split(values, np.cumsum(sizes)[:-1])
                    sides.append([sets[i] for i in coded.indices.to_pylist()])
                good = []
                for x, y in zip(*sides):
                    both = np.sort(np.concatenate([x, y]))
                    common = int((both[1:] == both[:-1]).sum())
                    good.append(100 * common >= threshold.percent * (len(both) - common))
                yield rows.select([0, 1]).filter(pa.array(good, pa.bool_()))
    return run


def _possible(left: str, right: str, threshold: Threshold) -> Column:
    """Whether two described sets can be similar, by their sizes and parity bitmaps.

    Bits differ in at most as many places as the sets have different elements.
    Long sets whose short bitmaps do not rule them out compare their long ones;
    the wider of two is folded, as the bits of a width hold those of its half.
    """
    most = ((F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles"))
            * (100 - threshold.percent) / (100 + threshold.percent))
    differ = lambda a, b: F.bit_count(a.bitwiseXOR(b)).cast("long")
    short = sum((differ(F.col(f"{left}.bits{i}"), F.col(f"{right}.bits{i}")) for i in range(BITMAP_WORDS)), F.lit(0))
    x, y = F.col(f"{left}.wide"), F.col(f"{right}.wide")

    def narrowed(bits: Column, other: Column) -> Column:
        half = (F.size(bits) / 2).cast("int")
        return F.when(F.size(bits) > F.size(other), F.zip_with(
            F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda a, b: a.bitwiseXOR(b))).otherwise(bits)

    long = F.aggregate(F.zip_with(narrowed(x, y), narrowed(y, x), differ), F.lit(0).cast("long"),
                       lambda total, n: total + n)
    return (short <= most) & (x.isNull() | y.isNull() | (long <= most))


def _similar(pairs: DataFrame, texts: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) whose texts are similar, compared n-gram by n-gram."""
    pairs = stage(pairs, "pairs")
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    few = broadcast_if_small(ids, ids.count(), BROADCAST_IDS)
    involved = texts.join(few, "doc_id", "left_semi")
    both = (pairs.join(involved.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(involved.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(_compared(threshold), "a long, b long")


def near_duplicate_groups(docs: DataFrame, threshold: Threshold = Threshold()) -> DataFrame:
    """Groups of documents linked by similar word n-gram sets.

    Reads ``doc_id`` (a long, unique) and ``text`` of ``docs``; other columns are
    ignored. Returns one row per document: ``doc_id``, ``n_shingles`` (the size of
    its set) and ``component_id``, the smallest id it reaches through links. A
    document without words, or with a NULL text, has no shingles and stays alone.
    Rows that repeat an id count as one document with several texts. A NULL id
    keeps its row and takes part in no link.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = ("doc_id long, n_shingles long, sum1 long, sum2 long, "
              + "".join(f"bits{i} long, " for i in range(BITMAP_WORDS)) + "wide array<long>, signatures array<long>")
    sets = stage(texts.mapInArrow(_described(threshold), schema), "ngram-sets")
    known = sets.filter("doc_id IS NOT NULL AND n_shingles > 0").drop("signatures")

    # Equal sets are one text: the smallest id stands for all of them.
    # Written out before the join, so that adaptive execution can split the rows of a large group.
    copies = stage(known.groupBy("sum1", "sum2", "n_shingles")
                   .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .filter("first < last").drop("last"), "equal-sets")
    copy_links = (known.join(copies, ["sum1", "sum2", "n_shingles"])
                  .filter("doc_id > first").select(F.col("doc_id").alias("b"), F.col("first").alias("a")))
    copy_links = stage(copy_links, "copies")

    by_signature = Window.partitionBy("signature")
    shared = stage(
        sets.filter("doc_id IS NOT NULL").select(F.explode("signatures").alias("signature"), "doc_id")
        .select("signature", "doc_id", F.min("doc_id").over(by_signature).alias("hub"),
                F.max("doc_id").over(by_signature).alias("top"))
        .filter("hub < top").drop("top"), "shared-signatures")

    def described(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) of different sets that can be similar."""
        return (pairs.join(known.alias("x"), F.col("a") == F.col("x.doc_id"))
                .join(known.alias("y"), F.col("b") == F.col("y.doc_id"))
                .filter(_possible("x", "y", threshold)).select("a", "b"))

    to_first = copy_links.select(F.col("b").alias("doc_id"), F.col("a").alias("first"))
    stars = (shared.filter("doc_id > hub").select("doc_id", "hub").distinct()
             .join(to_first, "doc_id", "left")
             .select(F.least("hub", F.coalesce("first", "doc_id")).alias("a"),
                     F.greatest("hub", F.coalesce("first", "doc_id")).alias("b"))
             .filter("a < b").distinct())
    links = stage(_similar(described(stars), texts, threshold)
                  .unionByName(copy_links), "links")
    groups = stage(connected_components(links), "groups")

    # What shares a signature and is still apart: one row per signature and distinct set.
    copied = broadcast_if_small(to_first, copy_links.count(), BROADCAST_IDS)
    grouped = broadcast_if_small(groups.withColumnRenamed("node", "doc_id"), groups.count(), BROADCAST_IDS)
    apart = (shared.join(copied, "doc_id", "left_anti").join(grouped, "doc_id", "left")
             .select("signature", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (apart.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("signature"))
    apart = stage(apart.join(mixed, "signature")
                  .join(known.dropDuplicates(["doc_id"]), "doc_id"), "apart")
    met = (apart.alias("x").join(apart.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                 & (F.col("x.component") < F.col("y.component"))
                                 & _possible("x", "y", threshold))
           .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
           .distinct())
    late = stage(_similar(met, texts, threshold), "late-links")
    if not late.isEmpty():
        groups = connected_components(links.select("a", "b").unionAll(late))
    return (sets.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, threshold: Threshold = Threshold()) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Columns stay as they are. Documents without words are all kept. Of rows that
    repeat an id, the one with the smallest text stays. Rows with a NULL id are all
    kept.
    """
    groups = stage(near_duplicate_groups(docs, threshold).select("doc_id", "component_id"), "group-of")

    def ids(found: DataFrame) -> DataFrame:
        found = stage(found.select(F.col("doc_id").alias("one_id")).distinct(), "ids")
        return broadcast_if_small(found, found.count(), BROADCAST_IDS)

    dropped = ids(groups.filter("component_id < doc_id"))
    left = docs.join(dropped, docs["doc_id"] == dropped["one_id"], "left_anti")
    repeated = ids(groups.filter("component_id = doc_id").groupBy("doc_id").count().filter("count > 1"))
    if repeated.isEmpty():
        return left
    again = docs["doc_id"] == repeated["one_id"]
    once = (left.join(repeated, again, "left_semi").groupBy("doc_id")
            .agg(F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")).select("row.*"))
    return left.join(repeated, again, "left_anti").unionByName(once)
