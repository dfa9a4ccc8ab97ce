"""Near-duplicate texts: a Jaccard join of word n-gram sets along chosen paths."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.components import connected_components
from climgrid.llm.text import bind, window_hashes, words
from climgrid.llm.word_tokens import slices
from climgrid.session import stored

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
DEPTH = 3
SMALL, BLOCK = 64, 512


def n_runs(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, even if each run splits to the end."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def shingles(text: Column, width: int) -> Column:
    """Hashes of the distinct windows of ``width`` lower-case words; a shorter text is one window."""
    return bind(words(F.lower(text)), lambda w: F.when(
        F.size(w) >= width, F.array_distinct(window_hashes(w, width))).when(
        F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<bigint>")))


def _token_sets(docs: DataFrame, width: int, picks: int) -> DataFrame:
    """Stores each text's n-gram set (sorted 32-bit hashes), a digest of it, and ``picks`` sampled members.

    The k-th sample is the member with the smallest k-th hash, so two texts draw the same one
    with a probability equal to their Jaccard similarity.
    """
    factors = np.random.default_rng(11).integers(1, 1 << 63, picks, np.uint64) * 2 + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in slices(whole["grams"], 1_000_000):
                batch = whole.slice(start, stop - start)
                flat = batch["grams"].flatten().to_numpy().view(np.uint64)
                sizes = np.diff(batch["grams"].offsets.to_numpy())
                starts, filled = np.cumsum(sizes) - sizes, sizes > 0
                chosen = np.zeros((len(sizes), picks), np.int64)
                for k, factor in enumerate(factors):
                    if len(flat):
                        mixed = (flat * factor) ^ (flat * factor >> np.uint64(32))
                        chosen[filled, k] = np.minimum.reduceat(mixed, starts[filled]).view(np.int64)
                small = flat.astype(np.uint32)
                sets = [np.unique(small[a:a + n]).astype("<u4").tobytes() for a, n in zip(starts, sizes)]
                digests = [hashlib.blake2b(s, digest_size=16).digest() if s else None for s in sets]
                yield pa.record_batch([
                    batch["doc_id"], pa.array(digests, pa.binary()), pa.array(sets, pa.binary()),
                    pa.array(list(chosen), pa.list_(pa.int64()))], names=["doc_id", "digest", "grams", "picks"])

    return stored(docs.select("doc_id", shingles(F.coalesce("text", F.lit("")), width).alias("grams")).mapInArrow(
        sample, "doc_id long, digest binary, grams binary, picks array<long>"), "gram-sets")


def _leaves(sets: DataFrame, runs: int) -> DataFrame:
    """The bucket (``path``) in which each set ends in each run, with its ``size``; lone sets are left out.

    Sets that drew the same member share a bucket.  Small buckets are done; larger ones are
    split again by the next draw, up to ``DEPTH`` times.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.struct(
        r.alias("run"), F.slice("picks", r * DEPTH + 1, DEPTH).alias("picks")))
    open_rows = sets.select("doc_id", F.explode(draws).alias("draw")).select(
        "doc_id", "draw.run", F.xxhash64("draw.run", F.get("draw.picks", F.lit(0))).alias("path"), "draw.picks")
    done = None
    for depth in range(1, DEPTH + 1):
        sizes = open_rows.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = stored(open_rows.join(sizes, "path"), "buckets")
        small = sized if depth == DEPTH else sized.where(F.col("size") <= SMALL)
        small = small.select("doc_id", "run", "path", "size")
        done = small if done is None else done.unionByName(small)
        open_rows = sized.where(F.col("size") > SMALL).select(
            "doc_id", "run", F.xxhash64("path", F.get("picks", F.lit(depth))).alias("path"), "picks")
    # similar sets meet again in most runs: of buckets with the same members, the first run's stays
    done = stored(done, "leaves")
    buckets = done.groupBy("path").agg(
        F.min("run").alias("run"), F.first("size").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    first = buckets.groupBy("size", "members").agg(F.min_by("path", F.struct("run", "path")).alias("path"))
    return done.join(first.select("path"), "path", "left_semi")


def _compare(members: list[dict], path: int, crossing: bool, similarity: float) -> list[tuple[int, int, int]]:
    """``doc_id, links, root`` of the sets in one bucket (or pair of blocks) that have a similar one there.

    A pair that also meets in an earlier run's bucket is counted there, so links add up to
    exact numbers.  ``root`` is the smallest identifier a set is connected with.
    """
    ids = np.array([m["doc_id"] for m in members])
    grams = [np.frombuffer(m["grams"], "<u4") for m in members]
    sizes = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, token, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    shared = times[token] > 1
    token, owner = number[token[shared]], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, 2048):
        a, b = np.searchsorted(token, [first, first + 2048])
        held = np.zeros((len(ids), 2048), np.float32)
        held[owner[a:b], token[a:b] - first] = 1
        common += held @ held.T
    alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(alike, False)
    if crossing:
        block = np.array([m["block"] for m in members])
        alike &= block[:, None] != block
    left, right = np.nonzero(alike)
    if not len(left):
        return []

    paths = np.array([m["paths"] for m in members])
    met = (paths[left] == paths[right]) & (paths[left] != 0)
    here = paths[left, met.argmax(1)] == path
    copies = np.array([m["copies"] for m in members])
    links = np.bincount(left[here], copies[right[here]], len(ids)).astype(np.int64)
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, left, root[right])
        if (least == root).all():
            break
        root = least
    return [(int(i), int(n), int(r)) for i, n, r, found in zip(ids, links, root, alike.any(1)) if found]


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, width: int = WORDS,
                    recall: float = RECALL) -> DataFrame:
    """Classes of texts that are linked by a Jaccard similarity of at least ``similarity``.

    A text is the set of its windows of ``width`` words.  Texts with equal sets are joined
    first and compared once.  The rest are split recursively by randomly drawn shared
    windows; all pairs of a small bucket are compared exactly.  Independent runs repeat this
    until a pair at the threshold is found with probability ``recall``.  Buckets that cannot
    be split are compared in pairs of blocks, so that no task holds all of one.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (smallest ``doc_id`` of its
    class) and ``n_links`` (how many other rows are similar enough).  Texts without a word,
    null included, are alone.  Repeated rows are each other's copies, and rows that share an
    identifier but not the text are compared like any others.  An empty table gives an empty
    one.  Other columns are dropped.
    """
    runs = n_runs(similarity, recall)
    rows = _token_sets(docs, width, runs * DEPTH)
    groups = stored(rows.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()), "equal-sets")  # written, so a set keeps its number
    firsts = groups.select("digest", F.col("first").alias("doc_id"), "node", "copies")
    sets = rows.join(firsts, ["digest", "doc_id"]).dropDuplicates(["node"]).drop("doc_id").withColumnRenamed("node", "doc_id")

    leaves = _leaves(sets.select("doc_id", "picks"), runs)
    paths = leaves.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("run", F.struct("path", "size")))).alias("at"))
    every = F.sequence(F.lit(0), F.lit(runs - 1))
    met = sets.select("doc_id", "copies", "grams").join(paths, "doc_id").select(
        "doc_id", "copies", "grams", F.transform(every, lambda r: F.coalesce(F.col("at")[r]["path"], F.lit(0))).alias("paths"),
        F.explode(F.map_values("at")).alias("leaf"))
    blocks = F.ceil(F.col("leaf.size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = met.withColumn("blocks", blocks).withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    buckets = dealt.groupBy(
        F.col("leaf.path").alias("path"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    ).agg(F.collect_list(F.struct("doc_id", "copies", "grams", "paths", "block")).alias("members")).where(F.size("members") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n in range(batch.num_rows):
                path, i, j = (batch[c][n].as_py() for c in ("path", "i", "j"))
                found += _compare(batch["members"][n].as_py(), path, i != j, similarity)
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["doc_id", "links", "root"])

    links = stored(buckets.mapInArrow(compare, "doc_id long, links long, root long"), "links")
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy(F.col("doc_id").alias("node")).agg(F.sum("links").alias("links"))
    members = stored(groups.join(classes.join(linked, "node"), "node", "left"), "members")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("first").alias("class_id"))
    described = members.join(smallest, "component", "left").select(
        "digest", F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "digest").join(described, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
