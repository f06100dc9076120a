"""Perplexity per word under a Kneser-Ney model of word trigrams.

A word's log probability is written as a sum over the n-grams that end at it and over
their contexts, where n-grams never seen add nothing. Counts of words and bigrams stay in
Spark tables that grow with the trusted texts. Trigrams are many times the disk of the
texts, so they are not kept: texts are read in passes, each for the trigrams with some of
the middle words, and those of trusted and of judged texts meet in the shard of their
middle word. Frequent middle words are split among shards by the word before them.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.staging import stage, stage_all

TEXT_BITS = 16              # of a text's place among those read together
WORD_BYTES = 6              # of a word's hash
BYTES_AT_ONCE = 1 << 21
LONG_WORD = 32              # bytes
PASSES = 8                  # over the texts; a power of two
SHARD_BYTES = 1 << 24       # of text whose trigrams one task joins, about
ROWS_AT_ONCE = 64           # of packed trigrams
BUCKETS = 1 << 16           # of words, to find frequent ones
START, END = np.uint64(0), np.uint64(1)

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
# Scripts written without blanks between words: each character counts as a word.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
PACKED = "shard int, learned boolean, keys binary, trusted binary, place binary, u binary, v binary, w binary"


class WordModel(NamedTuple):
    """Counts of trusted texts. Their trigrams are counted again where they are looked up."""
    texts: DataFrame            # text, text_key, trusted
    scored: bool                # whether they are among the texts to score
    pairs: DataFrame            # v, w, n (different words before them), shared (by two texts); w is NULL for v alone
    words: DataFrame            # word and its probability p
    cuts: list[list[float]]     # discounts of bigrams and trigrams
    unseen: float
    end: list[float]            # what the end of a text adds, for new and for trusted texts
    frequent: list[tuple[int, float]]   # buckets of words and their shares of all words


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of an n-gram from those of its context and its last word."""
    return _mixed(context * _GOLDEN + word)


@cache
def _kinds() -> np.ndarray:
    """Per code point 0 for blanks, 1 for parts of words and 2 for what is a word alone."""
    kinds = np.array([{"L": 1, "M": 1, "N": 1, "Z": 0, "C": 0}.get(unicodedata.category(chr(c))[0], 2)
                      for c in range(0x110000)], np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] *= 2
    return np.minimum(kinds, 2)


@cache
def _byte_kinds() -> bytes:
    return bytes(_kinds()[:128]) + bytes(128)


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in UTF-8."""
    points, kinds = np.frombuffer(text, np.uint8), np.frombuffer(bytearray(text.translate(_byte_kinds())), np.uint8)
    # Characters of several bytes: all of them get the kind of the character.
    lead = np.flatnonzero(points >= 0xC0)
    head = points[lead].astype(np.int64)
    size = 2 + (head >= 0xE0) + (head >= 0xF0)
    code = head & (0x7F >> size)
    more = [lead[size > i] + i for i in (1, 2, 3)]
    for i, at in enumerate(more, 1):
        code[size > i] = code[size > i] << 6 | points[at] & 0x3F
    kinds[lead] = _kinds()[code]
    for i, at in enumerate(more, 1):
        kinds[at] = kinds[lead[size > i]]
    first = kinds > 0
    last = first.copy()
    first[1:] &= (kinds[1:] == 2) | (kinds[:-1] != 1)
    for at in more:
        first[at] = False
    last[:-1] &= first[1:] | (kinds[1:] == 0)
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, whatever their case, and how many each text has. Marks are words too."""
    coded = [t.lower().encode("utf-8", "replace") for t in texts]
    flat = b"\n".join([*coded, bytes(8)])
    heads, ends = _words(flat)
    counts = np.diff(np.searchsorted(heads, np.cumsum([0, *(len(c) + 1 for c in coded)])))
    eight = np.ndarray(len(flat) - 7, np.uint64, flat, strides=(1,))
    sizes = ends - heads
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes = _mixed((eight[heads] & masks[np.minimum(sizes, 8)]) * _GOLDEN)
    for start in range(8, LONG_WORD, 8):
        at = np.flatnonzero(sizes > start)
        hashes[at] = _joined(hashes[at], eight[heads[at] + start] & masks[np.minimum(sizes[at] - start, 8)])
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = int.from_bytes(blake2b(flat[heads[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes, counts


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, each text between two ``START`` and an ``END``; the text and the place in it of each."""
    words, counts = word_hashes(texts)
    width = np.where(counts > 0, counts + 3, 0)
    of = np.repeat(np.arange(len(texts)), width)
    place = np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width)
    flat = np.full(len(of), START, np.uint64)
    last = place == width[of] - 1
    flat[last] = END
    flat[(place > 1) & ~last] = words >> np.uint64(64 - 8 * WORD_BYTES)
    return flat, of, place


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``BYTES_AT_ONCE`` of text (column 0)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(0)), 0)).astype(np.int64)
    part = np.cumsum(sizes) // BYTES_AT_ONCE + (np.arange(len(sizes)) >> TEXT_BITS)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def _packed(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])


def _arrays(packed: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in packed[column].to_pylist()] or [np.empty(0, kind)]


def _unpacked(packed: pa.Table, column: str) -> np.ndarray:
    short = np.concatenate(_arrays(packed, column, np.uint8)).reshape(-1, WORD_BYTES)
    hashes = np.zeros((len(short), 8), np.uint8)
    hashes[:, :WORD_BYTES] = short
    return hashes.view(np.uint64)[:, 0]


def _dealt(turn: int, shards: int, pieces: dict[int, int] | None,
           teach: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The trigrams whose middle word has its ``turn``, packed by shard.

    ``pieces`` says among how many shards each bucket of middle words is split; without
    it all are split. Trusted texts come in rows of their own, marked as ``learned`` if
    they ``teach``.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        among = np.ones(BUCKETS, np.uint64)
        for bucket, n in (pieces or {}).items():
            among[bucket] = n
        for batch in batches:
            for part in _runs(batch):
                flat, of, place = _trigrams([t or "" for t in part.column(0).to_pylist()])
                ends = np.flatnonzero(place > 1)
                number = flat[ends - 1]
                if pieces is not None:
                    split = among[number & np.uint64(BUCKETS - 1)]
                    hot = np.flatnonzero(split > 1)
                    number[hot] += _mixed(flat[ends[hot] - 2] * _GOLDEN) % split[hot]
                own = np.flatnonzero(number & np.uint64(PASSES - 1) == turn)
                ends, number = ends[own], number[own] // np.uint64(PASSES)
                if pieces is None:
                    number += _mixed(flat[ends - 2] * _GOLDEN) >> np.uint64(8)
                keys, trusted = np.asarray(part.column(1)), np.asarray(part.column(2)).astype(np.uint8)
                shard = (number % np.uint64(shards)).astype(np.int64) * 2 + trusted[of[ends]]
                # Equal words side by side compress well.
                low = np.uint64((1 << 24) - 1)
                order = np.argsort(shard.astype(np.uint64) << np.uint64(48) | (flat[ends - 1] & low) << np.uint64(24) | flat[ends] & low)
                ends, edges = ends[order], np.cumsum([0, *np.bincount(shard, minlength=2 * shards)])
                grams = [_packed(flat[ends - back]) for back in (2, 1, 0)]
                rows = []
                for k in np.flatnonzero(np.diff(edges)):
                    here = slice(edges[k], edges[k + 1])
                    has = np.zeros(len(part), bool)
                    has[of[ends[here]]] = True
                    at = (np.cumsum(has) - 1)[of[ends[here]]].astype(np.uint16)
                    rows.append((k // 2, teach and k % 2 == 1, keys[has].tobytes(), trusted[has].tobytes(), at.tobytes(), *(g[here].tobytes() for g in grams)))
                if rows:
                    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 6]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                     names=[c.split()[0] for c in PACKED.split(", ")])

    return deal


class _Counts(NamedTuple):
    """Different n-grams, how often they stand in trusted texts, and the first and last text that has each."""
    grams: np.ndarray
    at: np.ndarray              # the n-gram of each row counted
    n: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _count(grams: np.ndarray, first: np.ndarray, last: np.ndarray, n: np.ndarray | None = None) -> _Counts:
    at, found = pd.factorize(grams)
    ends = np.iinfo(np.int64)
    low, high = np.full(len(found), ends.max), np.full(len(found), ends.min)
    np.minimum.at(low, at, first)
    np.maximum.at(high, at, last)
    return _Counts(found, at, np.bincount(at, n, len(found)).astype(np.int64), low, high)


def _learned(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Counts]:
    """The different trigrams of trusted texts in a shard, as words and as counts."""
    packed = packed.filter(packed["learned"])
    u, v, w = (_unpacked(packed, c) for c in "uvw")
    texts = np.concatenate([k[at] for k, at in zip(_arrays(packed, "keys", np.int64), _arrays(packed, "place", np.uint16))])
    three = _count(_joined(_joined(u, v), w), texts, texts)
    one_of = np.empty(len(three.grams), np.int64)
    one_of[three.at] = np.arange(len(u))
    return u[one_of], v[one_of], w[one_of], three


def _bigrams(packed: pa.Table) -> pa.Table:
    """The bigrams that end a shard's trigrams, their middle words, and how many trigrams stand there 1 to 4 times."""
    _, v, w, three = _learned(packed)
    two = _count(_joined(v, w), three.first, three.last)
    one = _count(v, three.first, three.last, three.n)
    of = np.empty(len(two.grams), np.int64)
    of[two.at] = np.arange(len(v))
    often = np.bincount(np.minimum(three.n, 5), minlength=6)[1:5]
    none = lambda n: pa.nulls(n, pa.int64())
    columns = [(v[of].view(np.int64), one.grams.view(np.int64), none(4)), (w[of].view(np.int64), none(len(one.n)), np.arange(1, 5)),
               (two.n, one.n, often), (two.first, one.first, none(4)), (two.last, one.last, none(4))]
    return pa.table([pa.chunked_array([pa.array(x, pa.int64()) for x in c]) for c in columns], names=["v", "w", "n", "first", "last"])


def _cuts(t: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts of n-grams seen once, twice and more often, from how many are seen 1 to 4 times."""
    t = [0, *t]
    y = t[1] / max(1, t[1] + 2 * t[2])
    return [max(0.1, min(0.9 * k, k - (k + 1) * y * t[k + 1] / t[k])) if t[1] and t[k] else 0.5 for k in (1, 2, 3)]


def _rare(counts: DataFrame) -> list[int]:
    return list(counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())


def _shards(texts: DataFrame) -> int:
    """Among how many tasks a pass is dealt: some for each core, unless there is little text."""
    size = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASSES
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return min(4096, max(size // SHARD_BYTES, min(4 * cores, size >> 20)) + 1)


def train_word_model(trusted: DataFrame) -> tuple[WordModel, float] | None:
    """Counts of ``text`` of all ``trusted`` rows, and the log probability of a word never seen; None without any words.

    If ``trusted`` has a ``text_key``, a different long for each row, the model is for
    scoring texts among which these rows are, so that all are read together.
    """
    keyed = "text_key" in trusted.columns
    texts = trusted.select("text", F.col("text_key") if keyed else F.monotonically_increasing_id().alias("text_key"),
                           F.lit(True).alias("trusted"))
    shards = _shards(texts)
    pairs = stage_all((
        texts.mapInArrow(_dealt(turn, shards, None, True), PACKED).groupBy("shard")
        .applyInArrow(_bigrams, "v long, w long, n long, first long, last long")
        .groupBy("v", "w").agg(F.sum("n").alias("n"), (F.min("first") < F.max("last")).alias("shared"))
        for turn in range(PASSES)), "bigrams")
    two = pairs.filter("v IS NOT NULL AND w IS NOT NULL")
    one = stage(two.groupBy(F.col("w").alias("word")).agg(F.count("*").alias("n")), "words")
    cuts = _cuts(_rare(one))
    cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    known, total, given = one.agg(F.count("*"), F.sum("n"), F.sum(cut)).first()
    if not known:
        return None
    unseen = given / total / (known + 1)
    words = one.select("word", ((F.col("n") - cut) / total + unseen).alias("p"))
    often = {r.w: r.n for r in pairs.filter("v IS NULL").groupBy("w").agg(F.sum("n").alias("n")).collect()}
    middle = pairs.filter("v IS NOT NULL AND w IS NULL")
    end = math.log(words.filter(F.col("word") == int(END)).first().p / unseen)
    several = middle.filter(F.col("v") == int(START)).first().shared
    buckets = middle.groupBy((F.col("v") % BUCKETS).alias("bucket")).agg(F.sum("n").alias("n")).toPandas()
    shares = buckets.n / buckets.n.sum()
    frequent = [(int(b), float(x)) for b, x in zip(buckets.bucket, shares) if x > 1 / (4096 * PASSES)]
    return WordModel(texts, keyed, pairs, words, [_cuts(_rare(two)), _cuts([often[k] for k in (1, 2, 3, 4)])], unseen,
                     [end, end * several], frequent), math.log(unseen)


def _values(value: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """What n-grams add for new texts and for trusted ones; the last column is for those never seen."""
    return np.append([value, value * shared], [[0], [0]], axis=1)


def _gains(cuts: list[list[float]], unseen: float, end: list[float], all_scored: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """How much the trigrams in a shard, and what they end with, raise each text's log probability."""
    two_cuts, three_cuts = (np.array([0, *c]) for c in cuts)

    def gains(packed: pa.Table, pairs: pa.Table) -> pa.Table:
        v, n, shared, p = (np.asarray(pairs[c]) for c in ("v", "n", "shared", "p"))
        v, single = v.view(np.uint64), np.asarray(pairs["w"].is_null())
        w = np.asarray(pc.fill_null(pairs["w"], 0)).view(np.uint64)
        words, two = pd.Index(v[single]), pd.Index(_joined(v, w)[~single])
        of, n2 = words.get_indexer(v[~single]), n[~single]
        cut = two_cuts[np.minimum(n2, 3)]
        total = np.bincount(of, n2, len(words))
        weight = np.bincount(of, cut, len(words)) / total
        left = weight[of] * p[~single]
        p2 = (n2 - cut) / total[of] + left
        # Texts start with a word that is never predicted.
        of_words = _values(np.log(weight) + np.where(np.isnan(p[single]), 0, np.log(p[single] / unseen)), shared[single])
        of_two = _values(np.log(p2 / left), shared[~single])

        u, v, w, found = _learned(packed)
        three, cut = pd.Index(found.grams), three_cuts[np.minimum(found.n, 3)]
        ahead = _count(_joined(u, v), found.first, found.last, found.n)
        contexts, weight = pd.Index(ahead.grams), np.bincount(ahead.at, cut, len(ahead.n)) / ahead.n
        left = weight[ahead.at] * p2[two.get_indexer(_joined(v, w))]
        of_three = _values(np.log1p((found.n - cut) / ahead.n[ahead.at] / left), found.first < found.last)
        of_contexts = _values(np.log(weight), ahead.first < ahead.last)

        keys, sums = [np.empty(0, np.int64)], [np.empty(0)]
        judged = packed if all_scored else packed.filter(pc.invert(packed["learned"]))
        for rows in (judged.slice(i, ROWS_AT_ONCE) for i in range(0, len(judged), ROWS_AT_ONCE)):
            u, v, w = (_unpacked(rows, c) for c in "uvw")
            texts, places = _arrays(rows, "keys", np.int64), _arrays(rows, "place", np.uint16)
            at = np.concatenate(places) + np.repeat(np.cumsum([0, *map(len, texts[:-1])]), [len(x) for x in places])
            kind = np.concatenate(_arrays(rows, "trusted", np.uint8))[at]
            before = _joined(u, v)
            gain = (of_three[kind, three.get_indexer(_joined(before, w))] + of_contexts[kind, contexts.get_indexer(before)]
                    + of_two[kind, two.get_indexer(_joined(v, w))] + of_words[kind, words.get_indexer(v)]
                    + np.where(w == END, np.array(end)[kind], 0))
            keys.append(np.concatenate(texts))
            sums.append(np.bincount(at, gain, len(keys[-1])))
        return pa.table({"text_key": np.concatenate(keys), "gain": np.concatenate(sums)})

    return gains


def word_scores(docs: DataFrame, model: WordModel) -> DataFrame:
    """``text_key`` and ``gain``: by how much n-grams seen raise a text's log probability over that of unseen words.

    ``docs`` has ``text``, ``text_key`` (a long) and ``trusted``. An n-gram that only a
    trusted text itself has counts as unseen for it, as it would for a new text.
    """
    shards = _shards(docs)
    pieces = {bucket: n for bucket, share in model.frequent if (n := math.ceil(share * shards * PASSES)) > 1}
    split = docs.sparkSession.createDataFrame(
        list(pieces.items()), "bucket long, pieces long")
    pairs = (model.pairs.filter("v IS NOT NULL").withColumn("bucket", F.col("v") % BUCKETS)
             .join(F.broadcast(split), "bucket", "left"))
    number = F.explode(F.sequence("v", F.col("v") + F.coalesce("pieces", F.lit(1)) - 1))

    def gains(turn: int) -> DataFrame:
        packed = docs.select("text", "text_key", "trusted").mapInArrow(_dealt(turn, shards, pieces, model.scored), PACKED)
        if not model.scored:
            packed = packed.unionByName(model.texts.mapInArrow(_dealt(turn, shards, pieces, True), PACKED))
        known = (pairs.filter(F.col("pieces").isNotNull() | (F.col("v") % PASSES == turn))
                 .select("v", "w", "n", "shared", F.coalesce("w", "v").alias("word"), number.alias("number"))
                 .filter(F.col("number") % PASSES == turn).join(model.words.hint("shuffle_hash"), "word", "left")
                 .select(F.expr(f"CAST(number DIV {PASSES} % {shards} AS int)").alias("shard"), "v", "w", "n", "shared", "p"))
        return (packed.groupBy("shard").cogroup(known.groupBy("shard"))
                .applyInArrow(_gains(model.cuts, model.unseen, model.end, model.scored), "text_key long, gain double")
                .groupBy("text_key").agg(F.sum("gain").alias("gain")))

    return stage_all(map(gains, range(PASSES)), "gains").groupBy("text_key").agg(F.sum("gain").alias("gain"))
