"""Language identification, perplexity and quality rules on held-out and odd texts."""

import math
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from fieldops.llm.language_id import fit, keep_identified, language_of, train_language_model
from fieldops.llm.perplexity import judge_perplexity, ngram_codes, train_perplexity_model
from fieldops.llm.text_quality import common_words, js_distance, judge_quality, keep_good
from fieldops.llm.word_model import train_word_model, word_hashes, word_scores
from fieldops.sources.storage import shared_dir
from made_up import LANGUAGES, ODD_TEXTS, documents, prose

LANGS = ["en", "es"] * 40


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [prose(lang, 150, i) for i, lang in enumerate(LANGS)]
    shouted = [prose(lang, 150, 900 + i).upper().replace(" ", "!! ") for i, lang in enumerate(["en", "es"])]
    return documents(spark, texts + shouted + ODD_TEXTS, LANGS + ["en", "es"] + [None] * len(ODD_TEXTS))


def test_language_of_held_out_texts(spark, corpus):
    model = train_language_model(corpus.filter("doc_id % 4 > 1"))
    rows = corpus.select("doc_id", "text", "lang", language_of(corpus.text, model).alias("found")).collect()
    held_out = [r for r in rows if r.doc_id % 4 < 2 and r.doc_id < len(LANGS)]
    assert sum(r.lang == r.found.lang for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.found.score <= 1 for r in rows)
    for r in rows:
        if not any(c.isalpha() for c in r.text or ""):
            assert tuple(r.found) == ("und", 0.0)
    kept = keep_identified(corpus, model)
    assert kept.columns == corpus.columns
    assert set(range(len(LANGS))) <= {r.doc_id for r in kept.collect()}


def test_whole_text_counts():
    model = fit([prose(a, 100, i).encode() for i, a in enumerate(LANGS)], LANGS, epochs=3)
    english, spanish = (prose(a, 2000, 77).encode() for a in ("en", "es"))
    alone, joined = model.probabilities([english, english[:900] + spanish])
    assert alone.argmax() == 0 and joined.argmax() == 1
    assert np.allclose(model.probabilities([english]), model.probabilities([b"", english, spanish])[1:2], atol=1e-5)


def test_no_labelled_text_gives_no_language(spark):
    docs = documents(spark, ["some text"], [None])
    assert train_language_model(docs) is None
    assert docs.select(language_of(docs.text, None).alias("f")).first().f.lang == "und"


def test_probabilities_of_each_context_add_up_to_one(spark, corpus):
    model = train_perplexity_model(corpus.filter("lang IS NOT NULL"))
    assert set(model) == {"", "en", "es"}
    for table in model.values():
        sums = np.exp(table.astype(float)).reshape(-1, 32).sum(axis=1)
        assert np.allclose(sums, 1, atol=1e-3)


def test_ngram_codes_do_not_cross_texts():
    codes, lengths = ngram_codes(["ab", "", "c"])
    assert lengths.tolist() == [2, 0, 1]
    assert codes.tolist() == [1, 1 << 5 | 2, 3]


def test_perplexity_keeps_prose(spark, corpus):
    trusted = corpus.filter(f"doc_id < {len(LANGS)} AND doc_id % 3 > 0").select("doc_id")
    rows = {r.doc_id: r for r in judge_perplexity(corpus, trusted).collect()}
    assert len(rows) == corpus.count()
    assert all(rows[i].kept for i in range(len(LANGS)))
    assert not rows[len(LANGS)].kept and not rows[len(LANGS) + 1].kept
    assert rows[len(LANGS) + 2].perplexity is None and not rows[len(LANGS) + 2].kept
    untrusted = judge_perplexity(corpus, trusted.limit(0)).collect()
    assert len(untrusted) == len(rows) and not any(r.kept for r in untrusted)


def test_repeated_rows_read_like_one(spark, corpus):
    trusted = corpus.filter(f"doc_id BETWEEN 10 AND {len(LANGS) - 1}").select("doc_id")
    thrice = corpus.unionAll(corpus.filter("doc_id IN (1, 2, 30)")).unionAll(corpus.filter("doc_id IN (1, 2, 30)"))
    alone = {r.doc_id: r for r in judge_perplexity(corpus, trusted).collect()}
    for r in judge_perplexity(thrice, trusted).collect():
        for c in ("perplexity", "word_perplexity"):
            assert r[c] == pytest.approx(alone[r.doc_id][c])


def shuffle_files(spark):
    """The shuffle files now on the disks of this session."""
    disks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f.name for d in disks for f in Path(d).rglob("shuffle_*.data")}


def test_finished_steps_leave_no_shuffles(spark, corpus):
    spark.range(100).repartition(3).count()     # other queries keep theirs
    before = shuffle_files(spark)
    judged = judge_perplexity(corpus, corpus.filter("doc_id < 40").select("doc_id"))
    until = time.monotonic() + 20               # files are deleted in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
    assert judged.count() == corpus.count()


def ordered(words, seed):
    """Made-up text in which every word has few successors."""
    rng, at, made = random.Random(seed), 0, []
    for _ in range(words):
        made.append(f"{'abcdefghij'[at // 10]}o{'klmnprstvz'[at % 10]}a")
        at = (at * 7 + rng.choice([1, 2])) % 100
    return made


def test_perplexity_rejects_known_words_in_disorder(spark):
    texts = [ordered(200, i) for i in range(60)]
    mixed = [random.Random(i).sample(t, len(t)) for i, t in enumerate(texts[:20])]
    docs = documents(spark, [" ".join(t) for t in texts + mixed])
    rows = {r.doc_id: r for r in judge_perplexity(docs, docs.filter("doc_id BETWEEN 20 AND 59")).collect()}
    assert all(rows[i].kept for i in range(60))
    assert not any(rows[i].kept for i in range(60, 80))


def test_perplexity_tells_scripts_apart(spark):
    cyrillic, greek = ("".join(map(chr, range(a, a + 24))) for a in (0x430, 0x3B1))
    spell = lambda letters, seed: " ".join(
        "".join(letters[(ord(c) - 97) % 24] for c in w) for w in ordered(200, seed))
    docs = documents(spark, [spell(cyrillic, i) for i in range(40)] + [spell(greek, i) for i in range(5)])
    rows = {r.doc_id: r for r in judge_perplexity(docs, docs.filter("doc_id BETWEEN 10 AND 39")).collect()}
    assert all(rows[i].kept == (i < 40) for i in rows)


def plain_odds(texts):
    """Interpolated Kneser-Ney probabilities of a word after two others, by plain loops."""
    padded = [["<", "<", *t.split(), ">"] for t in texts]
    three = Counter(g for t in padded for g in zip(t, t[1:], t[2:]))
    two = Counter(g[1:] for g in three)
    levels = [Counter(g[1:] for g in two), two, three]

    def cut(counts, n):
        t, k = Counter(counts.values()), min(n, 3)
        y = t[1] / max(1, t[1] + 2 * t[2])
        return max(0.1, min(0.9 * k, k - (k + 1) * y * t[k + 1] / t[k])) if t[1] and t[k] else 0.5

    def odds(*gram):
        if not gram:
            return 1 / (len(levels[0]) + 1)
        counts, below = levels[len(gram) - 1], odds(*gram[1:])
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return below
        own = counts[gram] - cut(counts, counts[gram]) if gram in counts else 0
        return (own + sum(cut(counts, n) for n in after) * below) / sum(after)

    return odds


def test_word_scores_match_plain_loops(spark):
    texts = ["a b a c", "a b b", "c a b a b", "b"]
    odds = plain_odds(texts)
    assert sum(odds("a", "b", w) for w in ["a", "b", "c", ">", "new"]) == pytest.approx(1)
    model, unseen = train_word_model(documents(spark, texts))
    trials = ["a b", "c a b b new a", "new", "b a c"]
    docs = documents(spark, trials).selectExpr("text", "doc_id AS text_key", "false AS trusted")
    gains = {r.text_key: r.gain for r in word_scores(docs, model).collect()}
    for i, text in enumerate(trials):
        t = ["<", "<", *text.split(), ">"]
        assert gains[i] + unseen * (len(t) - 2) == pytest.approx(sum(math.log(odds(*g)) for g in zip(t, t[1:], t[2:])))


def test_frequent_words_are_split_without_changing_scores(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["the", "of", *map(str, range(40))], [30, 20] + [1] * 40, k=60)) for _ in range(12)]
    odds = plain_odds(texts)
    model, unseen = train_word_model(documents(spark, texts))
    assert max(share for _, share in model.frequent) > 0.2
    trials = [" ".join(rng.choices(["the", "of", "7", "new"], k=30)) for _ in range(3)]
    docs = documents(spark, trials).selectExpr("text", "doc_id AS text_key", "false AS trusted")
    gains = {r.text_key: r.gain for r in word_scores(docs, model).collect()}
    for i, text in enumerate(trials):
        t = ["<", "<", *text.split(), ">"]
        assert gains[i] + unseen * (len(t) - 2) == pytest.approx(sum(math.log(odds(*g)) for g in zip(t, t[1:], t[2:])))


def test_words_of_one_trusted_text_are_new_to_it(spark):
    texts = ["a b", "a b", "zz yy", "never seen"]
    docs = spark.createDataFrame([(t, i - 3, i < 3) for i, t in enumerate(texts)], "text string, text_key long, trusted boolean")
    model, _ = train_word_model(docs.filter("trusted"))
    gains = {r.text_key: r.gain for r in word_scores(docs, model).collect()}
    assert gains[-1] == pytest.approx(gains[0]) and gains[-3] == gains[-2] > gains[0]


def test_trigrams_are_not_kept_on_disk(spark):
    rng, words = random.Random(3), 100_000
    docs = documents(spark, [" ".join(str(rng.randrange(2000)) for _ in range(words // 20)) for _ in range(20)])
    kept = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))
    before = kept()
    model, _ = train_word_model(docs)
    word_scores(docs.selectExpr("text", "doc_id AS text_key", "false AS trusted"), model).count()
    assert kept() - before < 30 * words


def test_words_of_any_script():
    counts = word_hashes(["Two words", "", "don't!", "два слова", "中文字", " \n"])[1]
    assert counts.tolist() == [2, 0, 4, 2, 3, 0]
    upper, lower = word_hashes(["Word WORD drow"])[0], word_hashes(["word"])[0]
    assert upper[0] == upper[1] == lower[0] != upper[2]


def counted(text):
    """Word counts by plain loops."""
    words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w in windows if windows.count(w) > 1} if len(windows) < 5000 else set(windows)
    covered = {i + d for i, w in enumerate(windows) if w in often for d in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark, corpus):
    rows = {r.doc_id: r for r in judge_quality(corpus, ["doc_id", "text"]).select("row.*", "quality.*").collect()}
    assert len(rows) == corpus.count()
    for r in rows.values():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(rows[i].kept for i in range(len(LANGS)))
    assert not any(rows[i].kept for i in rows if i >= len(LANGS))
    good = keep_good(corpus)
    assert good.columns == corpus.columns and good.count() == len(LANGS)


def test_short_texts_stay_in_the_corpus(spark, corpus):
    short = documents(spark, [prose("en", 8, 1), prose("es", 30, 2), "!!! ### !!! $$$ ***"], ["en", "es", "en"])
    kept = keep_good(corpus.unionAll(short.withColumn("doc_id", short.doc_id + 1000))).filter("doc_id >= 1000")
    assert sorted(r.doc_id for r in kept.collect()) == [1000, 1001]


def test_common_words_are_those_of_most_texts(spark, corpus):
    held = {}
    for r in corpus.collect():
        found = Counter({w for w in re.split("[ \\t-\\r]+", (r.text or "").lower()) if w.isalpha()})
        held[r.lang] = held.get(r.lang, Counter()) + found
    rows = {r.of: r.common_words for r in common_words(corpus).collect()}
    assert rows == {lang: sorted(sorted(n, key=lambda w: (-n[w], w))[:15]) for lang, n in held.items()}


def test_any_language_is_judged_by_words(spark):
    # A made-up language, and a text of it without any of its common words.
    texts = [prose("es", 200, i) for i in range(30)]
    salad = " ".join(w for w in prose("es", 900, 99).split() if w.strip(".") not in LANGUAGES["es"][0])
    rows = judge_quality(documents(spark, [*texts, salad], ["xx"] * 31), ["doc_id"]).select("row.*", "quality.*").collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(30))
    assert max(r.char_distance for r in rows) < 0.25 < max(r.word_distance for r in rows)


def test_js_distance(spark):
    from pyspark.sql import functions as F
    pairs = [([1, 0], [0, 1]), ([2, 2], [1, 1]), ([3, 1], [1, 3]), ([0, 0], [1, 1])]
    rows = spark.createDataFrame(pairs, "p array<long>, q array<long>").select(js_distance(F.col("p"), F.col("q"))).collect()
    kl = lambda a, b: sum(x * math.log2(x / y) for x, y in zip(a, b) if x)
    middle = math.sqrt(kl([.75, .25], [.5, .5]) / 2 + kl([.25, .75], [.5, .5]) / 2)
    assert rows[0][0] == pytest.approx(1) and rows[1][0] == pytest.approx(0) and rows[2][0] == pytest.approx(middle)
    assert rows[3][0] is None
