"""Text quality by the perplexity of Kneser-Ney models of trusted text.

One model predicts words from the two before them (``word_model``), which tells known
words in a usual order from others. The other tells how words are spelled, also ones
never seen. A text has to read well under both.

The spelling model predicts each character from the three before it, over an alphabet of
32 symbols, so whatever the amount of text a language's tables stay within 32**4
entries. Counts of trusted n-grams are gathered from all trusted texts and joined,
shard by shard, with those of their contexts and of the shorter n-grams, which
gives interpolated modified Kneser-Ney probabilities. The finished table of each
language is small enough for every task to look up its texts' characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.staging import broadcast_if_small, shuffles_dropped, stage
from fieldops.llm.word_model import train_word_model, word_hashes, word_scores

ORDER = 4
BITS = 5                    # of one symbol
ALL_LANGUAGES = ""          # the model of all trusted text, for texts of other languages
BROADCAST_IDS = 1_000_000   # trusted ids sent to every executor at most (8 MB)
BYTES_AT_ONCE = 1 << 22


def _alphabet() -> bytes:
    """Symbol of each byte: 0 blank, 1-26 letters, then digits, marks, signs, non-ASCII lead and other bytes."""
    table = bytearray(256)
    for b in range(33, 256):
        c = chr(b)
        table[b] = (30 if b >= 192 else 31 if b >= 128 else ord(c.lower()) - 96 if c.isalpha()
                    else 27 if c.isdigit() else 28 if c in ".,;:'\"()-!?" else 29)
    return bytes(table)


ALPHABET = _alphabet()


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code of the n-gram that ends at each character (blanks stand before the text), and the texts' lengths."""
    coded = [t.encode("utf-8", "replace").translate(ALPHABET) for t in texts]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    ahead = ORDER - 1
    flat = np.frombuffer(b"".join(bytes(ahead) + c for c in coded), np.uint8).astype(np.int32)
    codes = np.zeros(max(0, len(flat) - ahead), np.int32)
    for i in range(ORDER):
        codes = (codes << BITS) | flat[i:len(flat) - ahead + i]
    own = np.ones(len(flat), bool)
    starts = np.cumsum(lengths + ahead) - (lengths + ahead)
    for i in range(ahead):
        own[starts + i] = False
    return codes[own[ahead:]], lengths


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``BYTES_AT_ONCE`` of text (column 1)."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE)) + 1
    edges = [0, *cuts.tolist(), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of a task's texts, per language and for all together."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in _runs(batch):
            langs = np.array(part.column(0).to_pylist(), object)
            codes, lengths = ngram_codes([t or "" for t in part.column(1).to_pylist()])
            for lang in {x for x in langs if x} | {ALL_LANGUAGES}:
                own = codes if lang == ALL_LANGUAGES else codes[np.repeat(langs == lang, lengths)]
                found = np.bincount(own, minlength=1 << BITS * ORDER)
                counts[lang] = counts[lang] + found if lang in counts else found
    for lang, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen),
                                          pa.array(found[seen])], names=["lang", "gram", "n"])


def _order(counts: DataFrame, order: int, shorter: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Interpolated probabilities ``p`` of one order's n-grams, and the ``weight`` contexts leave to shorter ones.

    ``counts`` has ``lang``, ``gram`` and ``n``; ``shorter`` the probabilities of
    the order below.
    """
    rare = lambda k: F.count_if(F.col("n") == k)
    y = F.col("t1") / (F.col("t1") + 2 * F.col("t2"))
    # Modified Kneser-Ney discounts of n-grams seen once, twice and more often.
    cut = lambda k: F.when(F.col("t1") * F.col(f"t{k}") > 0, F.greatest(F.lit(0.1), F.least(
        F.lit(0.9 * k), k - (k + 1) * y * F.col(f"t{k + 1}") / F.col(f"t{k}")))).otherwise(0.5)
    cuts = (counts.groupBy("lang").agg(*(rare(k).alias(f"t{k}") for k in (1, 2, 3, 4)))
            .select("lang", *(cut(k).alias(f"d{k}") for k in (1, 2, 3))))
    cut_of = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    each = counts.join(cuts, "lang").select(
        "lang", "gram", "n", F.shiftright("gram", BITS).alias("context"), cut_of.alias("cut"))
    contexts = (each.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("given"))
                .withColumn("weight", F.col("given") / F.col("total")))
    joined = each.join(contexts, ["lang", "context"])
    if shorter is None:
        below = F.lit(1 / (1 << BITS))
    else:
        joined = joined.withColumn("ending", F.col("gram") % (1 << BITS * (order - 1))).join(
            shorter.select("lang", F.col("gram").alias("ending"), F.col("p").alias("below")), ["lang", "ending"])
        below = F.col("below")
    p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("weight") * below
    return joined.select("lang", "gram", p.alias("p")), contexts.select("lang", "context", "weight")


def train_perplexity_model(trusted: DataFrame) -> dict[str, np.ndarray]:
    """Per language the log probability of every n-gram, learned from ``lang`` and ``text`` of all ``trusted`` rows.

    Shorter n-grams count the different characters seen before them. The driver
    receives at most 2 * 32**4 short rows per language, however much text there is.
    """
    counts = [stage(trusted.select("lang", "text").mapInArrow(_counted, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngram-counts")]
    for order in range(ORDER - 1, 0, -1):
        ending = (F.col("gram") % (1 << BITS * order)).alias("gram")
        counts.insert(0, counts[0].groupBy("lang", ending).agg(F.count("*").alias("n")))
    tables: dict[str, np.ndarray] = {}
    shorter = None
    for order, counted in enumerate(counts, 1):
        seen, contexts = _order(counted, order, shorter)
        shorter = stage(seen, "ngram-probabilities")
        found = shorter.toPandas().groupby("lang")
        weights = dict(list(contexts.toPandas().groupby("lang")))
        for lang, rows in found:
            below = tables.get(lang, np.full(1, 1 / (1 << BITS)))
            # Contexts never seen leave everything to the shorter n-gram.
            weight = np.ones(1 << BITS * (order - 1))
            weight[weights[lang]["context"]] = weights[lang]["weight"]
            table = np.repeat(weight, 1 << BITS) * (np.tile(below, 1 << BITS) if order > 1 else below[0])
            table[rows["gram"]] = rows["p"]
            tables[lang] = table
    return {lang: np.log(table).astype(np.float32) for lang, table in tables.items()}


def with_perplexity(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` per character of each whole text; NULL for one without characters.

    Passes on ``text_key`` and ``trusted``, and adds ``words``, how many the text has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)     # 4 MB per language

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            for part in _runs(batch):
                langs = part.column(0).to_pylist()
                texts = [t or "" for t in part.column(1).to_pylist()]
                codes, lengths = ngram_codes(texts)
                sums, ends = np.full(len(langs), np.nan), np.cumsum(lengths)
                if tables:
                    for i, (lang, end, length) in enumerate(zip(langs, ends.tolist(), lengths.tolist())):
                        if length:
                            table = tables.get(lang, tables[ALL_LANGUAGES])
                            sums[i] = table[codes[end - length:end]].sum(dtype=np.float64) / length
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), part.column(0), pa.array(np.exp(-sums), from_pandas=True), part.column(3),
                     part.column(4), pa.array(word_hashes(texts)[1])],
                    names=["doc_id", "lang", "perplexity", "text_key", "trusted", "words"])

    return docs.select("lang", "text", "doc_id", "text_key", "trusted").mapInArrow(
        score, "doc_id long, lang string, perplexity double, text_key long, trusted boolean, words long")


def _distinct(marked: DataFrame) -> DataFrame:
    """One row per ``text_key``. Only rows that repeat are shuffled with their texts."""
    keys = stage(marked.groupBy("text_key").count().filter("count > 1").select("text_key"), "repeated-texts")
    again = broadcast_if_small(keys, keys.count(), BROADCAST_IDS)
    return marked.join(again, "text_key", "left_anti").unionByName(
        marked.join(again, "text_key", "left_semi").dropDuplicates(["text_key"]))


def _scored(docs: DataFrame, trusted_ids: DataFrame) -> tuple[dict[str, np.ndarray], DataFrame]:
    """The spelling model, and both perplexities of each row."""
    ids = stage(trusted_ids.select("doc_id").filter("doc_id IS NOT NULL").distinct(), "trusted")
    few = broadcast_if_small(ids.withColumn("trusted", F.lit(True)), ids.count(), BROADCAST_IDS)
    marked = (docs.select("doc_id", "text", "lang").join(few, "doc_id", "left")
              .withColumn("trusted", F.coalesce("trusted", F.lit(False)))
              .withColumn("text_key", F.xxhash64("doc_id", "text")))
    once = _distinct(marked)
    model = train_perplexity_model(once.filter("trusted"))
    scored = stage(with_perplexity(marked, model), "perplexities")
    words = train_word_model(once.filter("trusted"))
    if words is None:
        scored = scored.withColumn("word_perplexity", F.lit(None).cast("double"))
    else:
        gains, unseen = word_scores(once, words[0]), words[1]
        # The end of a text is predicted like a word.
        scored = stage(scored.join(gains, "text_key", "left").withColumn("word_perplexity", F.when(
            F.col("words") > 0, F.exp(-unseen - F.coalesce("gain", F.lit(0.0)) / (F.col("words") + 1)))), "word-perplexities")
    return model, scored


def judge_perplexity(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.95,
                     margin: float = 1.5) -> DataFrame:
    """Keep what reads about as well as trusted text of its language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted_ids`` the ``doc_id`` of
    trusted ones. Returns ``doc_id``, ``lang``, ``perplexity`` (per character) and its
    ``threshold``, ``word_perplexity`` and its ``word_threshold``, and ``kept``. A
    language's thresholds are ``margin`` times that quantile of its trusted texts'
    perplexities. Languages without trusted text, and texts without a language, use
    the spelling model and thresholds of all trusted text. A text without characters
    or words lacks that perplexity and is not kept; without any trusted text nothing is.
    Rows that repeat both id and text teach the models once, and each is judged as one alone.
    """
    with shuffles_dropped(docs.sparkSession):
        model, scored = _scored(docs, trusted_ids)
    limits_of = [(margin * F.percentile_approx(c, quantile, 10_000)).alias(t)
                 for c, t in (("perplexity", "threshold"), ("word_perplexity", "word_threshold"))]
    trusted = scored.filter("trusted AND perplexity IS NOT NULL")
    limits = (trusted.filter("lang IS NOT NULL").groupBy(F.col("lang").alias("of")).agg(*limits_of)
              .unionByName(trusted.agg(*limits_of).withColumn("of", F.lit(ALL_LANGUAGES))))
    known = F.when(F.col("lang").isin([k for k in model if k]), F.col("lang")).otherwise(ALL_LANGUAGES)
    good = (F.col("perplexity") <= F.col("threshold")) & (F.col("word_perplexity") <= F.col("word_threshold"))
    return (scored.withColumn("of", known).join(limits, "of", "left")
            .select("doc_id", "lang", "perplexity", "threshold", "word_perplexity", "word_threshold",
                    F.coalesce(good, F.lit(False)).alias("kept")))
