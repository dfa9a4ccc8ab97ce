"""Token ids of many texts at once, for word-level BPE tokenizers."""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Latin letters, then ASCII punctuation: the tokenizer only puts the letters in lower case and
#: splits between the two parts, so each part can go to its BPE model directly.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """Byte-level alphabet: printable Latin-1 bytes stand for themselves, the rest for U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(256)) - printable))}


class WordTokenizer:
    """Encodes batches of texts with a ``tokenizers`` file, each distinct word once.

    The file must hold a lower-casing byte-level BPE that splits at white space and between
    letters and punctuation: the ids of a text are then those of its words in a row.  Ids of
    known words are kept until ``max_words`` of them are held.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _part(self, part: str) -> list[int]:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(spelled)] if part else []

    def _word(self, word: str) -> list[int]:
        if plain := PLAIN.fullmatch(word):
            return self._part(plain[1].lower()) + self._part(plain[2])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        encoded = [self._word(w) for w in words]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for x in encoded for i in x), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and the number of ids up to each text's end.

        A null text counts as empty.
        """
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.index) + len(words) > self.max_words:
            self._forget()
        if new := [w for w in words if w not in self.index]:
            self._learn(new)
        known = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]

        sizes = self.ends[known + 1] - self.ends[known]
        before = np.concatenate([[0], np.cumsum(sizes)])
        offsets = split.offsets.to_numpy()
        ends = before[offsets[1:] - offsets[0]] + np.arange(1, len(texts) + 1)
        out = np.full(int(ends[-1]) if len(ends) else 0, end_id, np.uint32)
        place = np.ones(len(out), bool)
        place[ends - 1] = False
        out[place] = self.ids[np.repeat(self.ends[known] - before[:-1], sizes) + np.arange(before[-1])]
        return out, ends


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for ``path``; what it has learnt serves later batches and tasks."""
    return WordTokenizer(path)


def slices(values: pa.Array, most: int = 4_000_000):
    """Index ranges of texts or lists with about ``most`` bytes or elements each, so that memory doesn't follow the batch size."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = np.cumsum(length(values).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(values):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield start, stop
        start = stop
