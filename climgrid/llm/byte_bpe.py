"""Byte-level BPE by merge ranks: all distinct words of a batch are merged together."""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from climgrid.llm.word_tokens import slices

#: How texts are split before merging.  White space is the Unicode property.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class _Pairs(dict):
    """The id that a pair of ids merges to, or -1; looked up in the ranks when first asked for."""

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]):
        super().__init__()
        self.ranks, self.tokens = ranks, tokens

    def __missing__(self, pair: tuple[int, int]) -> int:
        self[pair] = merged = self.ranks.get(self.tokens[pair[0]] + self.tokens[pair[1]], -1)
        return merged


class ByteBPE:
    """Encodes and decodes texts by a file of ``base64-token rank`` lines.

    Ids of known words are kept until ``max_words`` of them are held.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.letters = [self.ranks[bytes([b])] for b in range(256)]
        self.pairs = _Pairs(self.ranks, self.tokens)
        self.max_words = max_words
        self.known: dict[str, tuple[int, bytes, bytes]] = {}

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word: merges are replayed in rank order over all words at once.

        The ids of all words lie in one doubly linked list with breaks (-1) between words.
        ``where`` lists for each merge, by its rank, the positions of its pair.  A merge
        visits only these, and adds the pairs that its neighbours now form.
        """
        ids = [-1]
        for word in words:
            ids.extend(map(self.letters.__getitem__, word))
            ids.append(-1)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        where: dict[int, list[int]] = {}
        pairs = self.pairs
        left = -1
        for at, right in enumerate(ids, -1):
            if left >= 0 and right >= 0 and (rank := pairs[left, right]) >= 0:
                where.setdefault(rank, []).append(at)
            left = right
        queue = list(where)
        heapq.heapify(queue)

        while queue:
            rank = heapq.heappop(queue)
            for at in sorted(where.pop(rank)):
                gone = after[at]
                left, right = ids[at], ids[gone] if gone < len(ids) else -1
                if left < 0 or right < 0 or pairs[left, right] != rank:
                    continue  # an earlier merge took one of the two
                ids[at], ids[gone] = rank, -2
                after[at] = follower = after[gone]
                before[follower] = at
                for a, b in ((before[at], at), (at, follower)):
                    left, right = ids[a], ids[b]
                    if left >= 0 and right >= 0 and (new := pairs[left, right]) >= 0:
                        if new not in where:
                            where[new] = []
                            heapq.heappush(queue, new)
                        where[new].append(a)
        out: list[list[int]] = [[]]
        for i in ids[1:]:
            if i >= 0:
                out[-1].append(i)
            elif i == -1:
                out.append([])
        return out[:-1]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def digest(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text: number of ids, SHA-256 of its ids in decimal, SHA-256 of the decoded bytes."""
        split = [SPLIT.findall(t) for t in texts]
        if len(self.known) > self.max_words:
            self.known.clear()
        new = list({w for text in split for w in text if w not in self.known})
        for word, ids in zip(new, self.merge([w.encode() for w in new])):
            self.known[word] = len(ids), " ".join(map(str, ids)).encode(), self.decode(ids)
        for text in split:
            found = [self.known[w] for w in text]
            yield (sum(x[0] for x in found), hashlib.sha256(b" ".join([x[1] for x in found])).hexdigest(),
                   hashlib.sha256(b"".join([x[2] for x in found])).hexdigest())


@functools.cache
def byte_bpe(path: str) -> ByteBPE:
    """The process's coder for ``path``; words it has merged serve later batches and tasks."""
    return ByteBPE(path)


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encodes every whole ``text`` of ``docs`` by the rank file ``ranks`` and decodes it again.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes), one row per row of ``docs``.  A null text
    counts as empty: no ids, and the digests of nothing.  Other columns are dropped.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(ranks)
        for batch in batches:
            for start, stop in slices(batch["text"], 2_000_000):
                texts = batch["text"][start:stop].fill_null("").to_pylist()
                columns = list(zip(*coder.digest(texts)))
                yield pa.record_batch([batch["doc_id"][start:stop], *columns],
                                      names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
