"""Log-probability of texts under a subword model that sums over all segmentations."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.text import ascii_lower, words
from climgrid.llm.word_tokens import slices
from climgrid.session import stored

MARK = "▁"  # stands before every word in the vocabulary
SMOOTHING = 0.1
#: At most this many words are sent to all tasks: those that make up at least this part of all tokens.
FREQUENT_WORDS = 1_000_000
LONG_WORD = 32
WORDS_AT_ONCE = 200_000


class PieceLattice:
    """Marginal log-probabilities of words over all ways to cut them into vocabulary pieces.

    ``logs`` holds the natural log-probability of each piece.  The vocabulary's own scores
    give the first ones: merge ranks, which Zipf's law turns into frequencies.  Any character
    can also be spelled in bytes.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces, self.bytes, scores = {}, {}, []
        for i in range(model.get_piece_size()):
            piece, score = model.id_to_piece(i), model.get_score(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = len(scores)
                scores.append(-model.get_piece_size())
            elif not model.is_control(i) and not model.is_unknown(i) and score > -1e6:
                self.pieces[piece] = len(scores)
                scores.append(score)
        weights = 1 / (10 - np.array(scores))
        self.logs = np.log(weights / weights.sum())
        self.longest = max(map(len, self.pieces))
        by_size = {n: [p for p in self.pieces if len(p) == n] for n in range(1, self.longest + 1)}
        self.by_size = {n: (pa.array(p), np.array([self.pieces[x] for x in p])) for n, p in by_size.items() if p}

    def _spelled(self, characters: pa.Array) -> np.ndarray:
        """Log-probability of each character spelled in bytes."""
        coded = characters.dictionary_encode()
        own = [sum(self.logs[self.bytes[b]] for b in c.encode()) for c in coded.dictionary.to_pylist()]
        return np.array(own)[coded.indices.to_numpy()]

    def _credit_bytes(self, characters: pa.Array, uses: np.ndarray, usage: np.ndarray) -> None:
        """Adds ``uses``, how often each character is expected to be spelled, to its bytes."""
        coded = characters.dictionary_encode()
        totals = np.bincount(coded.indices.to_numpy(), uses, len(coded.dictionary))
        for character, total in zip(coded.dictionary.to_pylist(), totals.tolist()):
            for b in character.encode():
                usage[self.bytes[b]] += total

    def _edges(self, words: pa.Array, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece (or -1) and log-probability of the characters ``start`` to ``end`` of each word."""
        part = pc.utf8_slice_codeunits(words, start, end)
        known, numbers = self.by_size.get(end - start, (None, None))
        piece = np.full(len(words), -1)
        if known is not None:
            at = pc.index_in(part, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False)
            piece = np.where(at >= 0, numbers[at], -1)
        logs = np.where(piece >= 0, self.logs[piece], -np.inf)
        return piece, np.logaddexp(logs, self._spelled(part)) if end == start + 1 else logs

    def _forward(self, words: pa.Array, size: int, counts: np.ndarray | None, usage: np.ndarray | None) -> np.ndarray:
        """Marginals of ``words`` of ``size`` characters; adds expected uses of pieces to ``usage``, if given."""
        alpha = np.full((size + 1, len(words)), -np.inf)
        alpha[0], edges = 0, {}
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                edge = self._edges(words, start, end)
                if usage is not None:
                    edges[start, end] = edge
                alpha[end] = np.logaddexp(alpha[end], alpha[start] + edge[1])
        if usage is not None:
            beta = np.full((size + 1, len(words)), -np.inf)
            beta[size] = 0
            for (start, end), (piece, logs) in sorted(edges.items(), key=lambda x: -x[0][1]):
                beta[start] = np.logaddexp(beta[start], logs + beta[end])
            for (start, end), (piece, _) in edges.items():
                hit = piece >= 0
                share = alpha[start, hit] + self.logs[piece[hit]] + beta[end, hit] - alpha[size, hit]
                np.add.at(usage, piece[hit], counts[hit] * np.exp(share))
                if end == start + 1:
                    part = pc.utf8_slice_codeunits(words, start, end)
                    share = alpha[start] + self._spelled(part) + beta[end] - alpha[size]
                    self._credit_bytes(part, counts * np.exp(share), usage)
        return alpha[size]

    def _one(self, word: str, count: float = 0, usage: np.ndarray | None = None) -> float:
        """The marginal of a single word of any length; adds expected uses of pieces to ``usage``, if given.

        Memory grows with the word's length alone, as pieces are looked up again on the way back.
        """
        spelled = {c: sum(float(self.logs[self.bytes[b]]) for b in c.encode()) for c in set(word)}

        def ending(end: int) -> list[tuple[int, int, float]]:
            """Start, piece (-1: spelled in bytes) and log-probability of all that can end at ``end``."""
            found = [(end - 1, -1, spelled[word[end - 1]])]
            for start in range(max(0, end - self.longest), end):
                piece = self.pieces.get(word[start:end])
                if piece is not None:
                    found.append((start, piece, float(self.logs[piece])))
            return found

        alpha = [0.0]
        for end in range(1, len(word) + 1):
            terms = [alpha[start] + log for start, _, log in ending(end)]
            most = max(terms)
            alpha.append(most + math.log(sum(math.exp(t - most) for t in terms)))
        if usage is not None:
            # share of all segmentations that cut the word at each place
            cut, by_bytes = [0.0] * len(word) + [1.0], dict.fromkeys(spelled, 0.0)
            for end in range(len(word), 0, -1):
                for start, piece, log in ending(end):
                    share = cut[end] * math.exp(alpha[start] + log - alpha[end])
                    cut[start] += share
                    if piece >= 0:
                        usage[piece] += count * share
                    else:
                        by_bytes[word[start]] += count * share
            self._credit_bytes(pa.array(list(by_bytes), pa.string()), np.array(list(by_bytes.values())), usage)
        return alpha[-1]

    def log_probabilities(self, words: pa.Array, counts: np.ndarray | None = None,
                          usage: np.ndarray | None = None) -> np.ndarray:
        """Natural log of each word's marginal probability.

        With ``counts`` and ``usage``, the expected uses of every piece, bytes included, are
        added to ``usage``.  Words over ``LONG_WORD`` characters are taken one at a time.
        """
        marked = pc.binary_join_element_wise(pa.scalar(MARK), words, "")
        sizes = pc.utf8_length(marked).to_numpy()
        out = np.zeros(len(words))
        for size in np.unique(sizes[sizes <= LONG_WORD]).tolist():
            own = np.flatnonzero(sizes == size)
            out[own] = self._forward(marked.take(pa.array(own)), size, None if counts is None else counts[own], usage)
        for i in np.flatnonzero(sizes > LONG_WORD).tolist():
            out[i] = self._one(marked[i].as_py(), 0 if counts is None else float(counts[i]), usage)
        return out


def _together(batches: Iterator[pa.RecordBatch], rows: int = WORDS_AT_ONCE) -> Iterator[pa.Table]:
    """Joins small batches, as the lattice works on many words at a time."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(b.num_rows for b in held) >= rows):
            yield pa.Table.from_batches(held).combine_chunks()
            held = []


def word_counts(docs: DataFrame, learn: Column) -> DataFrame:
    """Every distinct word of all texts and ``c``, how often it occurs in the rows where ``learn`` holds."""
    rows = docs.select(learn.cast("int").alias("learn"), F.explode(words(ascii_lower(F.col("text")))).alias("word"))
    return stored(rows.groupBy("word").agg(F.sum("learn").alias("c")), "word-counts")


def fit_pieces(counted: DataFrame, lattice: PieceLattice) -> PieceLattice:
    """Re-estimates the pieces' probabilities from their expected uses in all counted words."""
    shared = counted.sparkSession.sparkContext.broadcast(lattice)

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usage = np.zeros(len(shared.value.logs))
        for table in _together(batches):
            shared.value.log_probabilities(table["word"].combine_chunks(), table["c"].to_numpy(), usage)
        yield pa.record_batch([np.arange(len(usage)), usage], names=["piece", "uses"])

    # one row per vocabulary piece
    expected = counted.where("c > 0").mapInArrow(uses, "piece long, uses double").groupBy("piece").sum().collect()
    usage = np.full(len(lattice.logs), SMOOTHING)
    for row in expected:
        usage[row["piece"]] += row["sum(uses)"]
    lattice.logs = np.log(usage / usage.sum())
    return lattice


def score_texts(docs: DataFrame, learn: Column, vocabulary: str) -> DataFrame:
    """Scores every whole ``text`` of ``docs`` by word counts and by the subword lattice.

    ``learn`` marks the rows to learn from; ``vocabulary`` is a ``sentencepiece`` file with
    byte pieces.  A text is its words between white space, with A-Z in lower case, and one
    end, which counts as a token.  Words are scored once each, wherever they occur:

    * ``base_score``: sum over tokens of log10((c + 0.1) / (N + 0.1 (V + 1))), with c, N and
      V the token's count, all tokens and distinct tokens in the rows to learn from;
    * ``score``: log10 of the text's probability, each word being the sum over all its
      segmentations into pieces.

    Words frequent enough to be at most ``FREQUENT_WORDS`` go to all tasks; rarer ones are
    joined, and none of those can be common enough to burden one task.

    Returns ``doc_id, n_tokens, n_known`` (c > 0)``, train_tokens`` (N)``, base_score,
    score``, one row per row of ``docs``.  A null text counts as empty and consists of its
    end.  Other columns are dropped; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    counted = word_counts(docs, learn)
    n_ends = docs.where(learn).count()
    totals = counted.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.when(F.col("c") > 0, 1)).alias("v")).first()
    n, v = totals["n"] + n_ends, totals["v"] + (n_ends > 0)
    whole = np.log10(n + SMOOTHING * (v + 1)) if n else np.log10(SMOOTHING)
    end = float(np.log10(n_ends + SMOOTHING) - whole)
    goes_on = float(np.log10(max(1 - 10 ** end, SMOOTHING)))

    lattice = spark.sparkContext.broadcast(fit_pieces(counted, PieceLattice(vocabulary)))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches):
            logs = lattice.value.log_probabilities(table["word"].combine_chunks()) / np.log(10) + goes_on
            base = np.log10(table["c"].to_numpy() + SMOOTHING) - whole
            yield pa.record_batch([table["word"].combine_chunks(), pc.greater(table["c"], 0).combine_chunks(), base, logs],
                                  names=["word", "known", "base", "score"])

    scored = stored(counted.mapInArrow(
        likely, "word string, known boolean, base double, score double"), "word-scores")
    least = float(np.log10(max(n / FREQUENT_WORDS, 1) + SMOOTHING) - whole)
    frequent = scored.where((F.col("base") >= least) & (F.length("word") <= LONG_WORD)).toArrow()
    return _sum_words(docs, scored, frequent, end, n_ends > 0).withColumn("train_tokens", F.lit(n).cast("long")).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _sum_words(docs: DataFrame, scored: DataFrame, frequent: pa.Table, end: float, end_known: bool) -> DataFrame:
    """Adds up the words' scores per text: the frequent ones at once, the others after a join."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent.combine_chunks())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        known_words = table["word"].combine_chunks() if table.num_rows else pa.array([], pa.string())
        values = np.array([np.append(table[c].to_numpy().astype(float), 0) for c in ("known", "base", "score")])
        for batch in batches:
            for start, stop in slices(batch["text"]):
                split = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"][start:stop]))
                flat = split.flatten()
                text = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
                filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
                coded, text = flat.filter(pa.array(filled)).dictionary_encode(), text[filled]
                at = pc.index_in(coded.dictionary, value_set=known_words).fill_null(-1).to_numpy(zero_copy_only=False)
                at = at[coded.indices.to_numpy()]
                sums = [np.bincount(text, v[at], len(split)) for v in values]
                rare = at < 0
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=len(split)))])
                others = coded.dictionary.take(coded.indices.filter(pa.array(rare)))
                yield pa.record_batch([
                    batch["row"][start:stop], batch["doc_id"][start:stop],
                    pa.array(np.bincount(text, minlength=len(split)) + 1), pa.array(sums[0].astype(np.int64) + end_known),
                    pa.array(sums[1] + end), pa.array(sums[2] + end),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), others)],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    sums = ("n_tokens", "n_known", "base_score", "score")
    partial = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        add_up, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>")
    scored = scored.withColumnRenamed("score", "log")
    each = partial.select("row", "doc_id", *sums, F.posexplode_outer("rare").alias("i", "word"))
    first = F.coalesce(F.col("i"), F.lit(0)) == 0
    joined = each.join(scored, "word", "left").select(
        "row", "doc_id", F.when(first, F.col("n_tokens")).alias("n_tokens"),
        (F.when(first, F.col("n_known")).otherwise(0) + F.coalesce(F.col("known").cast("int"), F.lit(0))).alias("n_known"),
        (F.when(first, F.col("base_score")).otherwise(0) + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.when(first, F.col("score")).otherwise(0) + F.coalesce("log", F.lit(0.0))).alias("score"))
    return joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in sums])
