"""Learnt models: held-out accuracy, exact sums over segmentations, and odd rows."""

import functools
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from climgrid.llm import lm_score, queries
from climgrid.llm.language_id import ContextTrees, identify_languages, learn_languages
from climgrid.llm.lm_score import MARK, PieceLattice, score_texts
from climgrid.llm.quality_cnn import ByteNetwork, learn_quality, score_quality
from climgrid.llm.sampling import spread_passages
from pyspark.sql import functions as F

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_lattice_sums_all_segmentations():
    lattice = PieceLattice(VOCABULARY)
    words = ["the", "ocean", "été", "日x", "q" * 40]
    got = lattice.log_probabilities(pa.array(words))
    assert got == pytest.approx([lattice._one(MARK + w) for w in words])
    for word, log in zip(words[:4], got):
        text, total = MARK + word, 0.0
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
            product = 1.0
            for a, b in zip([0, *ends], ends):
                p = math.exp(lattice.logs[lattice.pieces[text[a:b]]]) if text[a:b] in lattice.pieces else 0.0
                if b == a + 1:
                    p += math.exp(sum(lattice.logs[lattice.bytes[x]] for x in text[a].encode()))
                product *= p
            total += product
        assert math.log(total) == pytest.approx(log)


def test_expected_uses_are_slopes_of_the_log_probability():
    lattice = PieceLattice(VOCABULARY)
    lattice.logs[list(lattice.bytes.values())] += 8  # so that spelled characters matter
    words, counts = pa.array(["ocean", "日x𓀀", "海洋の温度は" * 9, "currents" * 12 + "𓀀é"]), np.array([3, 1, 2, 5])
    usage, direction = np.zeros(len(lattice.logs)), np.random.default_rng(1).normal(size=len(lattice.logs))
    lattice.log_probabilities(words, counts, usage)
    logs, ends = lattice.logs, []
    for step in (1e-5, -1e-5):
        lattice.logs = logs + step * direction
        ends.append(counts @ lattice.log_probabilities(words))
    assert usage @ direction == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-5)
    assert usage[[lattice.bytes[b] for b in "𓀀".encode()]].min() >= 5.99


def test_long_words_teach_their_pieces(spark):
    text = "海洋の温度は" * 9
    counted = spark.createDataFrame([(text, 1000), ("a", 1)], "word string, c long")
    lattice = lm_score.fit_pieces(counted, PieceLattice(VOCABULARY))
    assert lattice._one(MARK + text) > 54 * math.log(0.1)


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_scores_follow_their_definition(odd_docs, odd_texts, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(lm_score, "FREQUENT_WORDS", frequent)  # 3: nearly all words take the join
    learn = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in score_texts(odd_docs, learn, VOCABULARY).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in odd_texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 3 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(odd_texts)
    for i, own in enumerate(tokens):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert r.score < 0 and math.isfinite(r.score)
    assert score_texts(no_docs, learn, VOCABULARY).count() == 0


def test_languages_of_unseen_documents(spark, sf001, odd_docs, odd_texts, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    model = learn_languages(docs.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"), "doc_id"))
    odd = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    for i, text in enumerate(odd_texts):
        letters = any(c.isalpha() for c in text or "")
        assert (odd[i].lang_pred != "und") == letters and 0 <= odd[i].score <= 1
    assert identify_languages(no_docs, model).count() == 0
    assert learn_languages(no_docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}


def test_context_trees_are_distributions():
    trees = ContextTrees({"a": [b"abracadabra " * 40], "b": [b"banana bandana " * 40]}, order=3)
    bytes_per_symbol = np.bincount(trees.symbol)[:, None]
    assert (np.exp2(-trees.bits[1:].astype(float)) * bytes_per_symbol).sum(1) == pytest.approx(1, abs=1e-4)
    whole = trees.code_lengths([b"abracadabra banana", b"", b"banana"])
    assert whole[0] == pytest.approx(trees.code_lengths([b"abracadabra banana"])[0]) and (whole[1] == 0).all()
    assert whole[2].argmin() == 1


def brute_bits(training, language, text, order, least):
    """Code length of ``text``, each byte by its longest known context, with escapes worked out one by one."""
    def followers(context, name):
        return Counter(t[i + len(context)] for t in training[name] for i in range(len(t) - len(context)) if t.startswith(context, i))

    known = functools.cache(lambda c: sum(sum(followers(c, x).values()) for x in training) >= least)

    @functools.cache
    def chances(context):
        seen = followers(context, language)
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        total, distinct = sum(seen.values()), len(seen)
        if not total:
            return shorter
        left = sum(p for b, p in enumerate(shorter) if b not in seen)
        escape = distinct / (total + distinct)
        return [seen[b] / total * (1 - escape) if b in seen else escape * p / left for b, p in enumerate(shorter)]

    bits = 0.0
    for i, byte in enumerate(text):
        context = b""
        while len(context) < min(order, i) and known(text[i - len(context) - 1:i]):
            context = text[i - len(context) - 1:i]
        bits -= math.log2(chances(context)[byte])
    return bits


def test_code_lengths_follow_their_definition():
    training = {"a": [b"abracadabra " * 8, "été".encode() * 5], "b": [b"banana bandana ", b"cabana " * 9]}
    trees = ContextTrees(training, order=3, min_count=4)
    texts = [b"abracadabra", b"banana band", "zwölf étés".encode(), b"", b"x"]
    expected = [[brute_bits(training, x, t, 3, 4) for x in "ab"] for t in texts]
    np.testing.assert_allclose(trees.code_lengths(texts), expected, rtol=1e-5)
    np.testing.assert_allclose(trees.code_lengths(texts, part=7), expected, rtol=1e-5)


def test_deep_contexts_are_learnt_and_long_texts_are_read_to_their_end(spark):
    junk, prose = "zq xj " * 30, "the warm water moved north and the wind followed it. "
    late = prose * 200 + junk * 400  # made up: turns into junk after 10,000 characters
    passages = spark.createDataFrame([(late,), ("short",), (None,)], "text string").select(spread_passages(F.col("text"))).collect()
    assert junk[:60] in passages[0][0] and passages[0][0].startswith(prose) and passages[0][0].endswith(late[-500:])
    assert [r[0] for r in passages[1:]] == ["short", None]
    words = [prose.encode() * 50, b"of the and then there where these those " * 50]
    trees = ContextTrees({"a": words, "b": [x.upper() for x in words]})
    contexts = {w[i:i + 4] for w in words for i in range(len(w) - 4)}
    assert len(trees.child) > 2 * len(contexts)


def brute_score(network, text):
    """The network's answer for one text, window by window."""
    chunks = []
    for start in range(0, max(1, len(text)), 512):
        data = text[start:start + 518].ljust(518, b"\0")
        answers = [network.vectors[list(data[i:i + 8])].reshape(-1) @ network.filters for i in range(0, 512, 2)]
        chunks.append(np.tanh(np.max(answers, 0) + network.bias))
    features = np.concatenate([np.mean(chunks, 0), np.max(chunks, 0)])
    return 1 / (1 + np.exp(-(features @ network.weights + network.shift[0])))


def test_network_scores_follow_their_definition():
    network = ByteNetwork(filters=5, dims=3)
    network.weights[:] = np.linspace(-2, 1, 10)
    texts = [b"", b"short", bytes(range(256)) * 7, "été ".encode() * 400]
    assert network.scores(texts) == pytest.approx([brute_score(network, t) for t in texts], rel=1e-4)


def test_quality_of_unseen_documents(spark, sf001, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.quality).mean() >= 0.93
    sizes = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "length(text) as size").toPandas()
    long = found.merge(sizes, on="doc_id").query("size > 4000")
    assert len(long) and (long.predicted == long.quality).mean() >= 0.9
    assert found.score.between(0, 1).all()
    network = ByteNetwork()
    odd = score_quality(odd_docs, network).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(no_docs, network).count() == 0
    assert learn_quality(no_docs, labels.limit(0)) is None
    assert {r.predicted for r in score_quality(odd_docs, None).collect()} == {1}


def test_network_gradients():
    network = ByteNetwork(filters=3, dims=2)
    network.weights[:] = np.linspace(-1, 1, 6)
    texts, labels = [b"some text", b"x" * 1200, b""], np.array([1, 0, 1], np.float32)
    loss = lambda: -np.mean(np.log(np.where(labels > 0, s := network.scores(texts), 1 - s)))
    gradients = network._gradients(texts, labels)
    for name in ("bias", "weights", "shift", "filters"):
        values = getattr(network, name).reshape(-1)
        for i in range(min(4, len(values))):
            old = values[i]
            values[i] = old + 1e-2
            above = loss()
            values[i] = old - 1e-2
            slope, values[i] = (above - loss()) / 2e-2, old
            assert gradients[name].reshape(-1)[i] == pytest.approx(slope, abs=3e-3)
