"""Text quality classifier: a small convolutional network over bytes, trained and run in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.sampling import sample_per_class, spread_passages
from climgrid.llm.word_tokens import slices

WIDTH, STRIDE, CHUNK = 8, 2, 512


class ByteNetwork:
    """Bytes -> learned vectors -> filters over ``WIDTH`` bytes -> maximum per chunk -> mean and maximum -> probability.

    Chunks begin every ``CHUNK`` bytes and overlap by the filter width, so filters see every
    place of a text, however long.
    """

    def __init__(self, filters: int = 32, dims: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.5, (256, dims)).astype(np.float32)
        self.filters = rng.normal(0, (WIDTH * dims) ** -0.5, (WIDTH * dims, filters)).astype(np.float32)
        self.bias = np.zeros(filters, np.float32)
        self.weights = np.zeros(2 * filters, np.float32)
        self.shift = np.zeros(1, np.float32)

    def _chunks(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All chunks of the texts (a row each, with the overlap) and the first chunk of each text."""
        counts = np.fromiter((max(1, -(-len(t) // CHUNK)) for t in texts), np.int64, len(texts))
        flat = np.frombuffer(b"".join(t.ljust(n * CHUNK, b"\0") for t, n in zip(texts, counts.tolist())), np.uint8)
        rows = flat.reshape(-1, CHUNK)
        follow = np.zeros((len(rows), WIDTH - STRIDE), np.uint8)
        follow[:-1] = rows[1:, : WIDTH - STRIDE]
        firsts = np.cumsum(counts) - counts
        follow[firsts[1:] - 1] = 0
        return np.concatenate([rows, follow], 1), firsts

    def _pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest answer of each filter in each chunk, and the window that gave it."""
        x = self.vectors[chunks]
        steps = CHUNK // STRIDE
        n, dims = len(chunks), x.shape[2]
        windows = np.lib.stride_tricks.as_strided(
            x, (n, steps, WIDTH * dims), (x.strides[0], STRIDE * x.strides[1], x.strides[2]))
        answers = (windows.reshape(n * steps, -1) @ self.filters).reshape(n, steps, -1)
        at = answers.argmax(1)
        return np.tanh(np.take_along_axis(answers, at[:, None], 1)[:, 0] + self.bias), at

    def _features(self, pooled: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Mean and maximum of the chunks of each text."""
        counts = np.diff(firsts, append=len(pooled))[:, None]
        return np.concatenate([np.add.reduceat(pooled, firsts) / counts, np.maximum.reduceat(pooled, firsts)], 1)

    def scores(self, texts: list[bytes], max_chunks: int = 1024) -> np.ndarray:
        """Probability of label 1 for each text; long texts go through in parts, so memory stays bounded."""
        chunks, firsts = self._chunks(texts)
        pooled = [self._pool(chunks[i:i + max_chunks])[0] for i in range(0, len(chunks), max_chunks)]
        answer = self._features(np.concatenate(pooled), firsts) @ self.weights + self.shift[0]
        return 1 / (1 + np.exp(-answer.astype(np.float64)))

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 500, size: int = 48,
              rate: float = 0.01, seed: int = 5) -> ByteNetwork:
        """Fits all parameters with Adam; every step draws as many texts of either label."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == x) for x in (0, 1)]
        names = ("vectors", "filters", "bias", "weights", "shift")
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(g, size // 2) for g in groups])
            gradients = self._gradients([texts[i] for i in chosen], labels[chosen])
            pace = rate * min(1.0, 2 * (1 - (step - 1) / steps))
            for n in names:
                first[n] += 0.1 * (gradients[n] - first[n])
                second[n] += 0.01 * (gradients[n] ** 2 - second[n])
                change = first[n] / (1 - 0.9 ** step) / (np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-6)
                getattr(self, n)[...] -= pace * change
        share = labels.mean()
        self.shift += np.log(share / (1 - share))  # steps saw both labels equally often
        return self

    def _gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        chunks, firsts = self._chunks(texts)
        pooled, at = self._pool(chunks)
        features = self._features(pooled, firsts)
        n_filters, counts = pooled.shape[1], np.diff(firsts, append=len(chunks))
        error = (1 / (1 + np.exp(-(features @ self.weights + self.shift))) - labels).astype(np.float32) / len(texts)
        back = error[:, None] * self.weights
        text = np.repeat(np.arange(len(texts)), counts)
        highest = pooled == features[text, n_filters:]
        d = (back[text, :n_filters] / counts[text, None] + back[text, n_filters:] * highest) * (1 - pooled ** 2)
        # only the window with the largest answer passes a gradient on
        places = at[:, :, None] * STRIDE + np.arange(WIDTH)
        seen = chunks[np.arange(len(chunks))[:, None, None], places]
        x = self.vectors[seen].reshape(len(chunks), n_filters, -1)
        down = (d[:, :, None] * self.filters.T).reshape(*seen.shape, -1)
        vectors = np.stack([np.bincount(seen.reshape(-1), down[..., k].reshape(-1), 256)
                            for k in range(down.shape[-1])], 1)
        return {"vectors": vectors, "filters": np.einsum("nf,nfk->kf", d, x), "bias": d.sum(0),
                "weights": features.T @ error, "shift": error.sum(keepdims=True)}


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000, steps: int = 800) -> ByteNetwork | None:
    """A network trained on a bounded sample of labelled documents: about ``per_label`` for each label.

    Short texts are learnt whole, long ones from passages spread over all of their length.
    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  None unless both labels occur.
    """
    chosen = sample_per_class(labels.select("doc_id", "quality"), "quality", per_label)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", spread_passages(F.coalesce("text", F.lit(""))).alias("text"))
            .collect())
    rows.sort(key=lambda r: r.doc_id)
    quality = np.array([r.quality for r in rows], np.float32)
    if len(set(quality.tolist())) < 2:
        return None
    share = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    network = ByteNetwork().train([r.text.encode() for r in rows], quality, steps)
    sampled = quality.mean()
    network.shift += np.log(share[1] / share[0]) - np.log(sampled / (1 - sampled))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork | None, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` of its whole text and ``predicted`` (1 from ``threshold`` up).

    A null text counts as empty, and empty texts get the network's score for no bytes.
    Without a ``network`` every score is 1, so that nothing is rejected.
    """
    if network is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"), F.lit(1).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"], 2_000_000):
                texts = [x or b"" for x in batch["text"][start:stop].cast(pa.binary()).to_pylist()]
                scores = shared.value.scores(texts)
                yield pa.record_batch([batch["doc_id"][start:stop], scores, (scores >= threshold).astype(np.int32)],
                                      names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
