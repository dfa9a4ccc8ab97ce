"""Main text of web pages: a graphical model on the tree of a page's blocks says which are part of it."""

from __future__ import annotations

import functools
import html
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climgrid.llm.html_tree import Page, parse
from climgrid.llm.labelled_pages import labelled_pages
from climgrid.llm.word_tokens import slices

LABEL = "data-main="
ELEMENT, TEXT = 0, 1


class Forest:
    """The blocks of several pages, by depth, with the numbers of their known features."""

    def __init__(self, pages: Sequence[Page], known: dict[str, int]):
        sizes = np.fromiter((len(p.parents) for p in pages), np.int64, len(pages))
        self.parent = np.fromiter((x for p in pages for x in p.parents), np.int64, int(sizes.sum()))
        self.parent[self.parent >= 0] += np.repeat(np.cumsum(sizes) - sizes, sizes)[self.parent >= 0]
        self.kind = np.fromiter((ELEMENT if t is None else TEXT for p in pages for t in p.texts), np.int64, len(self.parent))
        found = [(i, known[f]) for i, x in enumerate(x for p in pages for x in p.features) for f in x if f in known]
        self.owner, self.feature = np.array(found, np.int64).reshape(-1, 2).T
        depth = np.zeros(len(self.parent), np.int64)
        for i, parent in enumerate(self.parent.tolist()):  # a block comes after the one around it
            if parent >= 0:
                depth[i] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(order) else []


class BlockModel:
    """Probability that each block belongs to the main text, given the whole page.

    A block's label depends on its own features and, through a potential for each pair of
    labels, on the label of the block around it.  On a tree, one pass of messages upwards
    and one downwards give the exact marginals.
    """

    def __init__(self, features: Sequence[str] = ()):
        self.known = {f: i for i, f in enumerate(features)}
        self.weights = np.zeros(len(self.known))
        self.pairs = np.zeros((2, 2, 2))  # kind of the inner block, label of the outer one, label of the inner one

    def _messages(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of the blocks, and of each block's pair of labels with the one around it."""
        n = len(forest.parent)
        up = np.zeros((n, 2))
        up[:, 1] = np.bincount(forest.owner, self.weights[forest.feature], n)
        pairs, sent = self.pairs[forest.kind], np.zeros((n, 2))
        for level in forest.levels[:0:-1]:
            inner = pairs[level] + up[level, None, :]
            sent[level] = np.logaddexp(inner[:, :, 0], inner[:, :, 1])
            np.add.at(up, forest.parent[level], sent[level])
        down, both = np.zeros((n, 2)), np.zeros((n, 2, 2))
        for level in forest.levels[1:]:
            outer = forest.parent[level]
            rest = (up[outer] + down[outer] - sent[level])[:, :, None] + pairs[level]
            down[level] = np.logaddexp(rest[:, 0], rest[:, 1])
            both[level] = rest + up[level, None, :]
        alone = up + down
        total = np.logaddexp(alone[:, 0], alone[:, 1])
        both = np.exp(both - total[:, None, None])
        both[forest.parent < 0] = 0
        return np.exp(alone[:, 1] - total), both

    def marginals(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """For each page, the probability of each of its blocks."""
        found = self._messages(Forest(pages, self.known))[0]
        return np.split(found, np.cumsum([len(p.parents) for p in pages])[:-1]) if pages else []

    def gradients(self, forest: Forest, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of the labels: what is seen less what the model expects."""
        marginals, both = self._messages(forest)
        weights = np.bincount(forest.feature, (labels - marginals)[forest.owner], len(self.weights))
        inner = np.flatnonzero(forest.parent >= 0)
        seen = np.zeros_like(both)
        seen[inner, labels[forest.parent[inner]], labels[inner]] = 1
        pairs = np.stack([(seen - both)[forest.kind == k].sum(0) for k in (ELEMENT, TEXT)])
        return weights, pairs


def learn_blocks(labelled: Sequence[str], steps: int = 100, rate: float = 0.15, decay: float = 1e-3, least: int = 3) -> BlockModel:
    """Trains a model on pages whose parts carry ``data-main="1"`` (main text) or ``"0"``; inner parts inherit it.

    Features that fewer than ``least`` blocks have are left out.
    """
    pages, labels, counts = [parse(x) for x in labelled], [], {}
    for page in pages:
        own: list[int] = []
        for parent, features in zip(page.parents, page.features):
            own.append(next((int(f[-1]) for f in features if f.startswith(LABEL)), own[parent] if parent >= 0 else 0))
            for f in features:
                counts[f] = counts.get(f, 0) + 1
        labels += own
    model = BlockModel(sorted(f for f, n in counts.items() if n >= least and not f.startswith(LABEL)))
    forest, truth = Forest(pages, model.known), np.array(labels, np.int64)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.pairs)]
    for step in range(1, steps + 1):
        for values, gradient, (mean, square) in zip((model.weights, model.pairs), model.gradients(forest, truth), moments):
            gradient = gradient / len(pages) - decay * values
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            values += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


@functools.cache
def learned_model() -> BlockModel:
    """The model trained on the library's own labelled pages."""
    return learn_blocks(labelled_pages())


def main_text(page: Page, probabilities: np.ndarray) -> str:
    """The page's runs of text that are more likely main text than not, one per line.

    Character references are decoded and white space becomes single spaces.
    """
    lines = (" ".join(html.unescape(t).split()) for t, p in zip(page.texts, probabilities) if t is not None and p >= 0.5)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``pages`` with a column ``text`` for ``html``: the article of each page without what surrounds it.

    Whole pages are read, however long or broken.  A page that is null, empty or has no main
    text gives an empty text.  Repeated rows are treated alike, and an empty table gives an
    empty one.  Other columns stay, except an earlier ``text``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = pages.drop("text")
    schema = kept.drop("html").schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [c for c in batch.schema.names if c != "html"]
            for start, stop in slices(batch["html"], 2_000_000):
                parsed = [parse(x or "") for x in batch["html"][start:stop].to_pylist()]
                texts = [main_text(p, m) for p, m in zip(parsed, shared.value.marginals(parsed))]
                part = batch.slice(start, stop - start).select(others)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*others, "text"])

    return kept.mapInArrow(extract, schema)
