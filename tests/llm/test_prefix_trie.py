"""The trie of conversations against one built turn by turn."""

import hashlib
import random

import pytest

from climgrid.llm.prefix_trie import prefix_trie
from climgrid.llm.queries import conversation_prefixes


def brute_trie(conversations):
    """One row per distinct beginning, worked out from lists of (role, text) per conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(c) == len(n) + 1 and c[:len(n)] == n for c in members)
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children(node),
                     sum(children(n) == 0 for n in subtree),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up(rng, n):
    """Invented conversations, many of which begin alike or are copies."""
    chats = {}
    for c in rng.sample(range(-5, 10 * n), n):
        if chats and rng.random() < 0.7:
            known = rng.choice(list(chats.values()))
            turns = known[:rng.randint(0, len(known))] if rng.random() < 0.7 else list(known)
        else:
            turns = []
        if rng.random() < 0.8:
            turns = turns + [(rng.choice(("user", "assistant", "")), rng.choice(("hi", "été", "", "ok then"))) for _ in range(rng.randint(0, 4))]
        chats[c] = turns
    return chats


@pytest.mark.parametrize("container", [1, 3, 5000])
def test_all_nodes(spark, monkeypatch, container):
    monkeypatch.setattr("climgrid.llm.queries.prefix_trie", lambda *a: prefix_trie(*a, container=container))
    chats = made_up(random.Random(container), 120)
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, conversation_prefixes(turns, ids).collect()), key=key) == sorted(brute_trie(chats), key=key)


def test_odd_rows(spark):
    turns = [(1, None, "user", "first"), (1, 0, None, "a"), (1, 1, "", None), (2, 5, "user", "first"), (2, 7, "", "a"), (2, 7, "", "a"),
             (3, 0, "use", "rfirst")]
    chats = {1: [("user", "first"), ("", "a"), ("", "")], 2: [("user", "first"), ("", "a"), ("", "a")], 3: [("use", "rfirst")]}
    schema = "conv_id long, turn int, role string, text string"
    got = conversation_prefixes(spark.createDataFrame(turns, schema)).collect()
    assert sorted(map(tuple, got)) == sorted(brute_trie(chats), key=lambda r: (r[0], r[1]))
    assert conversation_prefixes(spark.createDataFrame([], schema)).count() == 0
