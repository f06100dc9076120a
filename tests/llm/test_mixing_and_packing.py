"""Mixes hit their targets, and packing loses nothing and pads the least."""

import itertools
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldops.llm.packing import bucket_boundaries, pack
from fieldops.llm.source_mixing import HALF_SIZE, mix, mixed_sizes
from made_up import ODD_TEXTS, documents


def targets(sizes, share=1.5, most=2.0):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = ["hot"] * 300 + rng.choices(["a", "b", "c", "é", None, "tiny"], [9, 9, 9, 9, 9, 1], k=300)
    texts = ["w " * rng.randint(1, 60) for _ in sources]
    return documents(spark, texts + ODD_TEXTS, ["en"] * (len(texts) + len(ODD_TEXTS)), sources + ["a"] * len(ODD_TEXTS))


def test_sources_reach_their_targets(docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mixed_sizes(docs).collect()
    assert len(rows) == len(source)
    sizes, taken, told, longest = Counter(), Counter(), {}, Counter()
    for r in rows:
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        told[source[r.doc_id]] = (r.source_size, r.target)
        assert r.taken in (0, r.size, 2 * r.size)
    wanted = targets(sizes)
    for s in sizes:
        assert told[s] == (sizes[s], pytest.approx(wanted[s]))
        assert abs(taken[s] - wanted[s]) <= longest[s]
    assert abs(taken["hot"] - wanted["hot"]) <= 2
    again = mixed_sizes(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_long_documents_are_drawn_as_often_as_their_odds_say(spark):
    short, long, inclusion = 10, 600, 0.5
    docs = documents(spark, ["w " * (long if i % 2 else short) for i in range(3000)])
    lean = {n: n / (n + HALF_SIZE) for n in (short, long)}
    mean = sum(n * lean[n] for n in lean) / sum(lean)
    rows = mixed_sizes(docs).collect()
    drawn = {n: sum(r.taken == 2 * n for r in rows if r.size == n) / 1500 for n in lean}
    for n in lean:
        assert drawn[n] == pytest.approx(inclusion * (1 + (1 - inclusion) * (lean[n] - mean)), abs=0.05)
    assert drawn[long] > drawn[short] + 0.1


def test_mix_repeats_whole_rows(docs):
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.taken for r in mixed_sizes(docs).collect()}
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").split())
    assert all(words[i] == n for i, n in taken.items())


def test_empty_tables(spark):
    none = documents(spark, [])
    assert mixed_sizes(none).count() == 0 and mix(none).count() == 0 and pack(none).count() == 0
    assert [r.taken for r in mixed_sizes(documents(spark, [None, ""])).collect()] == [0, 0]


def test_boundaries_pad_the_least():
    rng = random.Random(4)
    for _ in range(30):
        lengths = sorted(rng.sample(range(1, 60), 8))
        counts = [rng.randint(1, 9) for _ in lengths]
        for k in (1, 2, 3, 8, 9):
            padded = lambda ends: sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))
            best = min(padded((*c, lengths[-1])) for c in itertools.combinations(lengths[:-1], min(k, 8) - 1))
            ends = bucket_boundaries(np.array(lengths), np.array(counts), k)
            assert len(ends) <= k and padded(ends) == best


def test_boundaries_of_many_lengths_need_little_memory():
    tracemalloc.start()
    ends = bucket_boundaries(np.arange(1, 4097), np.ones(4096), 2)
    assert ends == [2048, 4096] and tracemalloc.get_traced_memory()[1] < 2_000_000
    tracemalloc.stop()


def test_copies_meet_in_a_batch_only_by_chance(spark):
    texts = ["w " * random.Random(i).randint(1, 40) for i in range(1500)]
    docs = documents(spark, texts)
    rows = pack(docs.unionAll(docs), max_length=50, buckets=2, tokens_per_batch=400).collect()
    batches = defaultdict(set)
    for r in rows:
        batches[r.doc_id].add((r.bucket, r.batch))
    assert sum(len(own) == 1 for own in batches.values()) < 0.1 * len(texts)


def test_packing_keeps_every_token(docs):
    rows = pack(docs, max_length=50, buckets=4, tokens_per_batch=400).collect()
    pieces, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.n_tokens))
        if r.n_tokens:
            batches[r.bucket, r.batch].append(r)
        else:
            assert r.bucket is None and r.batch is None
    words = {r.doc_id: len([w for w in (r.text or "").split() if w]) for r in docs.collect()}
    for doc, found in pieces.items():
        assert sum(n for _, n in found) == words[doc]
        assert sorted(found) == [(i * 50, min(50, words[doc] - i * 50)) for i in range(len(found))]
    assert set(pieces) == set(words)
    for (bucket, batch), members in batches.items():
        length = members[0].padded_length
        assert all(r.n_tokens <= length == r.padded_length for r in members)
        assert sorted(r.slot for r in members) == list(range(len(members)))
        last = max(b for k, b in batches if k == bucket)
        assert len(members) == 400 // length or batch == last and len(members) < 400 // length
