"""Periodic runs of words, such as a line or phrase said over and over, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.word_tokens import slices

SHORTEST = 12
#: Periods below this are looked for at every word, longer ones by stretches of words that come again.
DENSE = 16
RUN = "start: long, length: long, period: long"


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last place of each stretch of true values."""
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    return edges[::2], edges[1::2]


class _Stretches:
    """Hashes of all stretches of 1, 2, 4, ... words, to compare two places at once."""

    def __init__(self, words: np.ndarray):
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        self.levels = [mixed ^ (mixed >> np.uint64(29))]

    def double(self) -> None:
        """Adds the hashes of stretches twice as long."""
        last, size = self.levels[-1], 1 << (len(self.levels) - 1)
        both = last[:-size] * np.uint64(0xBF58476D1CE4E5B9) + last[size:]
        self.levels.append((both ^ (both >> np.uint64(31))) * np.uint64(0x94D049BB133111EB))

    def extend(self, first: np.ndarray, end: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Widens diagonals on both sides while words equal those ``lag`` before, by less than the longest stretch."""
        for level in range(len(self.levels) - 2, -1, -1):
            hashes, size = self.levels[level], 1 << level
            at = first - size
            fits = np.flatnonzero(at >= lag)
            fits = fits[hashes[at[fits]] == hashes[at[fits] - lag[fits]]]
            first[fits] -= size
            fits = np.flatnonzero(end < len(hashes))
            fits = fits[hashes[end[fits]] == hashes[end[fits] - lag[fits]]]
            end[fits] += size
        return first, end


def _diagonals(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First place, end and lag of the stretches whose words equal those ``lag`` before.

    Short lags are compared word by word.  A run with a longer period has at least as many
    matching words on its diagonal as the period.  So for lags from ``2 * size`` to below
    ``4 * size``, it holds a whole block of ``size`` words that starts at a multiple of
    ``size``: only such blocks look up their earlier occurrences, and blocks that follow each
    other with the same lag lengthen one diagonal.  However often a word occurs, this keeps
    the number of open diagonals in proportion to the text.
    """
    for lag in range(1, min(DENSE, len(words))):
        first, end = _stretches(words[lag:] == words[:-lag])
        yield first + lag, end + lag, np.full(len(first), lag)

    hashes, size = _Stretches(words), DENSE // 2
    for _ in range(size.bit_length() - 1):
        hashes.double()
    places = np.arange(len(hashes.levels[-1]))
    while 4 * size <= len(words):
        _, group, times = np.unique(hashes.levels[-1][places], return_inverse=True, return_counts=True)
        again = times[group] > 1
        places, group = places[again], group[again] * len(words)
        if not len(places):
            return
        keys = np.sort(group + places)
        block = places % size == 0
        at, group = places[block], group[block]
        low = np.searchsorted(keys, group + np.maximum(at - 4 * size + 1, 0))
        found = np.searchsorted(keys, group + np.maximum(at - 2 * size, -1), "right") - low
        found = np.maximum(found, 0)
        earlier = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
        at = np.repeat(at, found)
        lag = at - keys[earlier] % len(words)
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        opens = np.flatnonzero((np.diff(at, prepend=-1) != size) | (np.diff(lag, prepend=-1) != 0))
        closes = np.append(opens[1:], len(at))[:len(opens)] - 1
        yield *hashes.extend(at[opens], at[closes] + size, lag[opens]), lag[opens]

        held = np.zeros(len(words) + size, bool)
        held[places] = True
        places = places[held[places + size]]
        hashes.double()
        size *= 2


def word_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """``start, length, period`` of all runs in a text given as numbers for its words, by start and period.

    A run is a stretch of at least ``shortest`` words and two periods in which every word
    equals the one a period before; it can't be made longer, and no smaller period fits it.
    """
    runs = []
    for first, end, lag in _diagonals(words):
        enough = end - first >= np.maximum(shortest - lag, lag)
        first, end, lag = first[enough], end[enough], lag[enough]
        runs.append(np.stack([first - lag, end - first + lag, lag], 1))
    found = np.concatenate(runs or [np.empty((0, 3), np.int64)])
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    smallest = np.any(np.diff(found[:, :2], axis=0, prepend=-1) != 0, axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_word_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` of its whole text, and ``text`` without the repeats.

    Words are what white space (ASCII) separates.  ``runs`` is an array of ``start`` (number of
    the first word, from 0), ``length`` and ``period``, by start and period; see
    :func:`word_runs`.  Of each run, ``text`` keeps the first period; its words are joined by
    single spaces.  A null text counts as empty and has no runs.  Repeated rows are each
    treated alike, an empty table gives an empty one, and other columns are dropped.

    Several texts are searched together, a very long one by itself; the memory this takes
    follows the number of its words, whatever they are.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                split = pc.ascii_split_whitespace(batch["text"][first:last].cast(pa.large_string()).fill_null(""))
                words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
                real = pc.not_equal(words, "")
                words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
                n = last - first
                ends = np.cumsum(np.bincount(owner, minlength=n))
                # a number of its own parts each text from the next
                numbers = np.arange(len(words) + n)
                place = np.arange(len(words)) + owner
                numbers[place] = words.dictionary_encode().indices.to_numpy() + len(numbers)
                runs = word_runs(numbers, shortest)
                text = np.searchsorted(ends + np.arange(n), runs[:, 0], "right")
                runs[:, 0] -= text

                repeats = np.zeros(len(words) + 1, np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(repeats)[:-1] == 0
                kept_ends = np.cumsum(np.bincount(owner[kept], minlength=n))
                rest = pa.LargeListArray.from_arrays(np.append(0, kept_ends), words.filter(pa.array(kept)))

                runs[:, 0] -= np.append(0, ends)[text]
                fields = pa.StructArray.from_arrays([np.ascontiguousarray(c) for c in runs.T], ["start", "length", "period"])
                offsets = np.append(0, np.cumsum(np.bincount(text, minlength=n))).astype(np.int32)
                yield pa.record_batch(
                    [batch["doc_id"][first:last], pa.ListArray.from_arrays(offsets, fields),
                     pc.binary_join(rest, pa.scalar(" ", pa.large_string())).cast(pa.string())], names=["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, runs array<struct<{RUN}>>, text string")
