"""Packs tokenized documents into sequences of limited length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from climgrid.llm.word_tokens import slices, word_tokenizer

MAX_LENGTH = 2048
BUFFER_TOKENS = 2_000_000
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


class OpenWindows:
    """Windows that still have room, found by remaining capacity.

    ``tree`` is a segment tree over capacities 0 to ``size``: a node is true if a window with
    a capacity below it is open.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.tree[node] = bool(self.windows[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        if len(self.windows[room]) == 1:
            self._mark(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the window with the least room that holds ``length``, and its room."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self._mark(room)
        return window, room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows; pieces are at most ``size`` long."""
    window, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    free = OpenWindows(size)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        window[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            free.put(found[0], found[1] - length)
    return window, offset, opened


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_length: int = MAX_LENGTH,
                   buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Packs the ids of all ``docs`` (``doc_id``, ``text``), each followed by ``end_id``.

    Documents over ``max_length`` are first cut into full windows; the rest of them and all
    shorter ones go, longest first, each to the fullest window that holds it.  Every task
    packs its rows in buffers of ``buffer_tokens``, so nothing is shuffled and memory stays
    bounded, while a buffer has about a thousand windows to choose from.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` there, and ``ids`` (little-endian unsigned
    32-bit).  The pieces of a sequence leave no gap; what is missing to ``max_length`` is
    padding.  A null text counts as empty and gives its end mark; an empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, next_id = word_tokenizer(tokenizer), TaskContext.get().partitionId() << 40
        held, n_held = [], 0
        for batch in batches:
            for start, stop in slices(batch["text"]):
                ids, ends = words.encode(batch["text"][start:stop], end_id)
                held.append((batch["doc_id"][start:stop].to_numpy(zero_copy_only=False), ids, ends))
                n_held += len(ids)
                if n_held >= buffer_tokens:
                    packed, next_id = _pack_buffer(held, max_length, next_id)
                    yield from packed
                    held, n_held = [], 0
        if held:
            yield from _pack_buffer(held, max_length, next_id)[0]

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def _pack_buffer(held: list, max_length: int, next_id: int) -> tuple[list[pa.RecordBatch], int]:
    """Pieces of the buffered documents in their order, and the next free sequence number."""
    doc_ids = np.concatenate([x[0] for x in held])
    ids = np.concatenate([x[1] for x in held]).astype("<u4", copy=False)
    sizes = np.concatenate([np.diff(x[2], prepend=0) for x in held])
    counts = -(-sizes // max_length)
    doc = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * max_length
    length = np.minimum(sizes[doc] - start, max_length)
    window, offset, opened = best_fit(length, max_length)

    ends = np.cumsum(length)
    out = []
    for a in range(0, len(doc), 4096):  # pieces lie in the buffer one after the other
        part = slice(a, a + 4096)
        first = ends[a] - length[a]
        bounds = np.concatenate([[0], ends[part] - first]) * 4
        data = ids[first:ends[part][-1]]
        out.append(pa.record_batch([
            pa.array(doc_ids[doc[part]], pa.int64(), from_pandas=True), pa.array(start[part]), pa.array(length[part]),
            pa.array(sizes[doc[part]]), pa.array(window[part] + next_id), pa.array(offset[part]),
            pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                  [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])], schema=PIECES))
    return out, next_id + opened
