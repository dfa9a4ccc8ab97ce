"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.sampling import sample_per_class, spread_passages
from climgrid.llm.word_tokens import slices

UNKNOWN = "und"
PART = 1_000_000


def _join(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with ``order`` zeros before each, so that no context reaches the text before; starts."""
    gap = bytes(order)
    data = np.frombuffer(b"".join(x for text in texts for x in (gap, text)) + gap, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + order
    return data, np.concatenate([[0], np.cumsum(sizes)]) + order


class ContextTrees:
    """Byte contexts of up to ``order`` bytes with one set of frozen symbol statistics per language.

    All languages share one tree of the contexts that occur ``min_count`` times or more in
    the training texts; a context that a language has not seen counts there as its next
    shorter one.  A symbol new to a context costs an escape (method C: as likely as the
    context has distinct symbols) and is then predicted by the shorter context among the
    symbols still possible.  All bytes that no training text has share one column.
    """

    def __init__(self, texts: dict[str, list[bytes]], order: int = 4, min_count: int = 8):
        self.languages, self.order = sorted(texts), order
        raw = [_join(texts[x], order)[0] for x in self.languages]
        used = np.flatnonzero(sum(np.bincount(x, minlength=256) for x in raw)[1:]) + 1
        size = len(used) + 2  # symbol 0 parts the texts, the last one stands for unused bytes
        self.symbol = np.full(256, size - 1, np.int16)
        self.symbol[0], self.symbol[used] = 0, np.arange(1, len(used) + 1)
        bytes_per_symbol = np.append(np.ones(size - 1), 255 - len(used))
        joined = [self.symbol[x] for x in raw]
        # node 0 is the dead end, 1 the empty context; deeper contexts have higher numbers
        self.child = np.zeros((2, size), np.int32)
        parents, levels = [0, 0], [(1, 2)]
        at = [(x[order:] > 0).astype(np.int32) for x in joined]
        counts = [np.bincount(n * size + x[order:], minlength=2 * size).astype(np.int32) for n, x in zip(at, joined)]
        for depth in range(1, order + 1):
            seen = np.zeros(self.child.size, np.int64)
            for i, x in enumerate(joined):
                at[i] = at[i] * size + x[order - depth:len(x) - depth]
                seen += np.bincount(at[i], minlength=len(seen))
            seen[:size] = seen[::size] = 0
            new = np.flatnonzero(seen >= min_count)
            first = len(parents)
            parents.extend((new // size).tolist())
            levels.append((first, len(parents)))
            self.child = np.concatenate([self.child, np.zeros((len(new), size), np.int32)])
            self.child.reshape(-1)[new] = np.arange(first, len(parents))
            for i, x in enumerate(joined):
                at[i] = self.child.reshape(-1)[at[i]]
                deeper = np.bincount(at[i] * size + x[order:], minlength=len(parents) * size)[first * size:]
                counts[i] = np.concatenate([counts[i], deeper.astype(np.int32)])
        del joined, at
        self.bits = np.zeros((len(parents), size, len(self.languages)), np.float32)
        for i in range(len(counts)):
            own, counts[i] = counts[i], None
            p = self._probabilities(own.reshape(-1, size), np.array(parents), levels, bytes_per_symbol)
            self.bits[:, :, i] = np.negative(np.log2(p, out=p), out=p)

    @staticmethod
    def _probabilities(counts: np.ndarray, parents: np.ndarray, levels: list[tuple[int, int]], weight: np.ndarray) -> np.ndarray:
        """Probability of each byte after each context; ``weight`` is the number of bytes that a symbol stands for."""
        p = np.full(counts.shape, 1 / 256, np.float32)
        parts = [(a, min(a + 4096, last)) for first, last in levels for a in range(first, last, 4096)]
        for first, last in parts:
            c, shorter = counts[first:last], p[parents[first:last]]
            n, distinct = c.sum(1, keepdims=True), (c > 0).sum(1, keepdims=True)
            rest = np.where(c > 0, 0, shorter)
            left = rest @ weight[:, None]
            escape = np.where(left > 0, distinct / np.maximum(n + distinct, 1), 0)
            own = c / np.maximum(n, 1) * (1 - escape) + escape * rest / np.where(left > 0, left, 1)
            p[first:last] = np.where(n > 0, own, shorter)
        return np.maximum(p, 1e-12, out=p)

    def code_lengths(self, texts: list[bytes], part: int = PART) -> np.ndarray:
        """Bits that each whole text takes in each language: one row per text.

        ``part`` bytes are looked up at a time, so memory doesn't follow the length of a text.
        """
        data, starts = _join(texts, self.order)
        begins = starts[:-1] - self.order
        ends = starts[1:] - 2 * self.order
        child, bits = self.child.reshape(-1), self.bits.reshape(-1, len(self.languages))
        size = self.child.shape[1]
        total = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(data) - self.order, part):
            symbols = self.symbol[data[first:first + part + self.order]]
            last = first + len(symbols) - self.order
            node = deepest = np.ones(last - first, np.int32)
            for depth in range(1, self.order + 1):
                node = child[node * size + symbols[self.order - depth:len(symbols) - depth]]
                deepest = np.maximum(deepest, node)
            cost = bits[deepest * size + symbols[self.order:]]
            for i in range(np.searchsorted(ends, first, "right"), np.searchsorted(begins, last)):
                total[i] += cost[max(begins[i] - first, 0):max(ends[i] - first, 0)].sum(0, dtype=np.float64)
        return total


def learn_languages(docs: DataFrame, documents_per_language: int = 600, **options) -> ContextTrees | None:
    """Context trees from a bounded sample of ``docs`` with a ``lang``: about so many for each language.

    Short texts are learnt whole, long ones from passages spread over all of their length.
    None if no document has a language and a text.
    """
    sample = sample_per_class(docs.select("lang", "text"), "lang", documents_per_language)
    texts: dict[str, list[bytes]] = {}
    for row in sample.select("lang", spread_passages(F.col("text")).alias("text")).collect():
        if row.text:
            texts.setdefault(row.lang, []).append(row.text.encode())
    return ContextTrees(texts, **options) if texts else None


def identify_languages(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """One row per row of ``docs`` with the language in which its whole text takes the fewest bits.

    Returns ``doc_id, lang_pred, score``; ``score`` is the probability of the language given
    the text, all languages being equally likely before.  Texts that are null or have no
    letter, and all texts if there is no ``model``, get ``und`` and 0.  Ties go to the first
    language in alphabetical order.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, UNKNOWN], object)
        for batch in batches:
            for start, stop in slices(batch["text"], 2_000_000):
                texts = [x or b"" for x in batch["text"][start:stop].cast(pa.binary()).to_pylist()]
                bits = trees.code_lengths(texts)
                best = bits.argmin(1)
                score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                known = batch["letters"][start:stop].to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    [batch["doc_id"][start:stop], names[np.where(known, best, -1)].tolist(), np.where(known, score, 0.0)],
                    names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")
