"""The Jaccard join links exactly what comparing all pairs links."""

import random

import numpy as np
import pytest

from fieldops.llm.components import connected_components
from fieldops.llm.near_duplicates import Threshold, keep_one_per_group, near_duplicate_groups, signatures
from made_up import ODD_TEXTS, documents, prose


def shingles(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def by_all_pairs(texts, threshold):
    sets = [shingles(t, threshold.n) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold.percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def edited(text, edits, rng):
    w = text.split(" ")
    for _ in range(edits):
        w[rng.randrange(len(w))] = "changed"
    return " ".join(w)


THRESHOLDS = [Threshold(), Threshold(percent=85, n=4), Threshold(percent=95, n=1)]


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_groups_match_all_pairs(spark, threshold):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for seed, words in enumerate([5, 9, 14, 30, 60, 120, 400, 1500]):
        base = prose("en", words, seed)
        texts += [base, base.upper(), *(edited(base, e, rng) for e in (0, 1, 1, 2, 3, words // 40, words // 25))]
    passage = prose("en", 60, 99)     # shared by texts that are otherwise different
    texts += [passage + " " + prose("en", 40, 200 + i) for i in range(10)]
    rows = near_duplicate_groups(documents(spark, texts), threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_all_pairs(texts, threshold)


def test_a_chain_of_edits_is_one_group(spark):
    words = prose("en", 200, 1).split()
    texts = [" ".join(words)]
    for i in range(12):
        words[i * 15] = f"changed{i}"
        texts.append(" ".join(words))
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_similar_sets_share_a_signature(threshold):
    rng, missed = random.Random(5), 0
    for _ in range(400):
        size = rng.choice([1, 6, 7, 12, 20, 33, 80, 150, 400, 1100])
        gone = rng.randint(0, (100 - threshold.percent) * size // 100)
        added = max(0, 100 * (size - gone) // threshold.percent - size)
        a = [rng.getrandbits(62) for _ in range(size)]
        b = a[gone:] + [rng.getrandbits(62) for _ in range(added)]
        values = np.array(sorted(a) + sorted(b), np.uint64)
        found, of = signatures(values, np.array([len(a), len(b)]), threshold)
        missed += not set(found[of == 0]) & set(found[of == 1])
    assert missed == 0


def test_one_of_each_group_stays_with_its_columns(spark):
    text = prose("en", 100, 1)
    docs = documents(spark, [text, None, text + " end", None, prose("en", 100, 2)])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 9), (5, 5), *((i, i + 1) for i in range(20, 60))]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8, **{i: 20 for i in range(20, 61)}}


@pytest.mark.parametrize("text", ["two words", "only three words"])
def test_a_table_of_one_short_text(spark, text):
    rows = near_duplicate_groups(documents(spark, [text])).collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == [(0, 1, 0)]
