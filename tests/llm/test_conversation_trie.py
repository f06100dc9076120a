"""The trie against one built from every prefix of every conversation."""

import random
from hashlib import sha256

import pytest

from fieldops.llm import conversation_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, node string"


def expected(conversations):
    clean = {(i, tuple((role or "", text or "") for role, text in turns or [])) for i, turns in conversations if i is not None}
    members = {}
    for i, turns in clean:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((i, depth == len(turns)))
    children = {node: [c for c in members if len(c) == len(node) + 1 and c[:-1] == node] for node in members}
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in sorted(i for i, ended in members[node] if ended))
        rows.append((min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(seed, conversations, words, longest):
    """Invented chats over so few different turns that they often begin alike."""
    rng = random.Random(seed)
    turns = lambda: [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.randint(0, longest))]
    return [(rng.randrange(-5000, 20_000), turns()) for _ in range(conversations)]


CASES = {
    "short": made_up(1, 150, ["a", "é b", ""], 5),
    "one deep": [*made_up(2, 30, ["a", "b"], 3), (7, [("user", "a")] * 80), (8, [("user", "a")] * 60 + [("user", "b")])],
    "copies": [(i, [("user", "hello"), ("bot", "hi")]) for i in range(-2000, 9000, 37)],
    "odd": [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, [("a", "bc")]), (6, [("ab", "c")]),
            (5, [("a", "bc")]), (5, [("a", "x")]), (None, [("a", "bc")])],
}


@pytest.mark.parametrize("turns_in_a_task", [3, 20_000])
@pytest.mark.parametrize("case", CASES)
def test_every_node(spark, monkeypatch, case, turns_in_a_task):
    monkeypatch.setattr(trie, "PEEL_TURNS", turns_in_a_task if case != "one deep" else max(turns_in_a_task, 40))
    rows = [(i, turns, "x") for i, turns in CASES[case]]
    found = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(CASES[case])


def test_empty_table(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
