"""Periodic runs of words against a search of every stretch."""

import random

import numpy as np
import pytest

from climgrid.llm.word_runs import find_word_runs, word_runs


def brute_runs(words, shortest=12):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(((s, k, p) for (s, k), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    gone = {i for s, k, p in runs for i in range(s + p, s + k)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    """Words of a small vocabulary with stretches that repeat, some of them broken or nested."""
    words = []
    while len(words) < rng.choice((0, 5, 30, 200, 900)):
        part = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 70))]
        part *= rng.randint(1, 6)
        words += part[: rng.randint(1, len(part))]
    return words


@pytest.mark.parametrize("seed", range(60))
def test_all_runs(seed):
    words = made_up(random.Random(seed))
    got = word_runs(np.array([ord(w) for w in words], np.int64))
    assert [tuple(r) for r in got.tolist()] == brute_runs(words)


def test_texts(spark, odd_docs, odd_texts, no_docs):
    rng = random.Random(1)
    texts = [t for t in odd_texts if len(t or "") < 60_000] + [" ".join(made_up(rng)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in find_word_runs(docs.repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [tuple(r) for r in got[i].runs]
        assert got[i].text == without_repeats(words, runs)
        if len(words) < 2000:
            assert runs == brute_runs(words)
    assert find_word_runs(odd_docs).count() == len(odd_texts)
    assert find_word_runs(no_docs).count() == 0


def test_one_word_said_a_million_times():
    words = np.zeros(1_000_001, np.int64)
    words[500_000] = 1
    assert word_runs(words).tolist() == [[0, 500_000, 1], [500_001, 500_000, 1]]
