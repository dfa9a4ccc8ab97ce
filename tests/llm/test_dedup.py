"""Exact and near-duplicates against all pairs."""

import hashlib
import random
import re

import pytest

from climgrid.llm import near_dedup
from climgrid.llm.components import connected_components
from climgrid.llm.exact_dedup import exact_duplicates
from climgrid.llm.near_dedup import near_duplicates


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_copies(odd_docs, odd_texts, no_docs, keep, best):
    groups = {}
    for i, text in enumerate(odd_texts):
        groups.setdefault(normal(text), []).append(i)
    got = {r.doc_id: r for r in exact_duplicates(odd_docs, keep, runs=10, fan_in=3).collect()}
    assert len(got) == len(odd_texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best(ids), len(ids), i == best(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def brute_classes(texts, similarity=0.8):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [[j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])]
             for i in range(len(sets))]
    root = list(range(len(sets)))
    for _ in root:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(root))]
    return [(r, len(x)) for r, x in zip(root, links)]


@pytest.mark.parametrize("small, block", [(64, 512), (4, 7)])
def test_near_copies(spark, odd_texts, no_docs, monkeypatch, small, block):
    monkeypatch.setattr(near_dedup, "SMALL", small)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = list(odd_texts)
    passage = [word() for _ in range(40)]
    for n_copies, n_changes in ((40, 2), (6, 1), (3, 9), (2, 4)):
        base = [word() for _ in range(120)]
        for _ in range(n_copies):
            changed = list(base)
            for _ in range(rng.randint(0, n_changes)):
                changed[rng.randrange(120)] = word()
            texts.append(" ".join(changed))
    texts += [" ".join(passage + [word() for _ in range(100)]) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_classes(texts)
    assert near_duplicates(no_docs).count() == 0


def test_texts_that_share_an_identifier(spark):
    words = [f"w{i}" for i in range(60)]
    near = " ".join(words[:-1] + ["other"])
    rows = [(1, " ".join(words)), (1, "something else altogether, of more than five words"), (2, near), (5, None), (5, near)]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == [(1, 1, 0), (1, 1, 2), (2, 1, 2), (5, 1, 2), (5, 5, 0)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(300, 200), (250, 300), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 250: 200, 300: 200}
