"""The trie of conversations that begin with the same turns, built as a burst trie."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.session import stored

#: A container may hold this many conversations, more only so that no more than MAX_HEADS prefixes burst.
CONTAINER, MAX_HEADS = 5_000, 100_000
ID = 16
ROOT = b""
NODE = ("node_id binary, parent_id binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_bytes long")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (identifiers of its prefixes in a row, 16 bytes each) and ``sizes`` (bytes of each text)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), turn_id.alias("id"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: t["id"]).alias("ids"), F.transform("turns", lambda t: t["size"]).alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for ids in batch["ids"].to_pylist():
                path, last = [], ROOT
                for turn in ids:
                    last = hashlib.blake2b(last + turn, digest_size=ID).digest()
                    path.append(last)
                paths.append(b"".join(path))
            yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.binary()), batch["sizes"]], names=["conv_id", "path", "sizes"])

    return stored(ordered.mapInArrow(chain, "conv_id long, path binary, sizes array<int>"), "conversation-paths")


def _heads(paths: DataFrame, container: int) -> dict[bytes, dict]:
    """The root and all prefixes of more than a container of conversations: at most MAX_HEADS of them.

    All turns together are as many as the members of all prefixes, so with containers of
    at least ``turns / MAX_HEADS`` conversations no more than that many prefixes exceed one.
    """
    total = paths.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                      F.sum(F.size("sizes")).alias("turns")).first()
    if not total.n_convs:
        return {}
    at = lambda i: F.substring("path", i * ID + 1, ID)
    prefixes = paths.where("size(sizes) > 0").select("conv_id", F.explode(F.transform("sizes", lambda size, i: F.struct(
        at(i).alias("node_id"), F.when(i > 0, at(i - 1)).otherwise(F.lit(ROOT)).alias("parent_id"),
        (i + 1).alias("depth"), size.alias("size")))).alias("p"))
    often = prefixes.groupBy("p").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where(
        F.col("n_convs") > max(container, -(-total.turns // MAX_HEADS))).select("p.*", "n_convs", "conv_id")
    heads = {ROOT: {"node_id": ROOT, "parent_id": None, "depth": 0, "size": 0, "n_convs": total.n_convs, "conv_id": total.conv_id}}
    for row in sorted(often.collect(), key=lambda r: r.depth):
        heads[bytes(row.node_id)] = row.asDict() | {"node_id": bytes(row.node_id), "parent_id": bytes(row.parent_id)}
    return heads


def _placed(paths: DataFrame, heads: dict[bytes, dict]) -> DataFrame:
    """Each conversation's suffix below the last head on its path; those that end at a head have none."""
    names = paths.sparkSession.sparkContext.broadcast({k: h["conv_id"] for k, h in heads.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, path, sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "sizes"))):
                depth, head = 0, ROOT
                while depth < len(sizes) and (below := path[depth * ID:(depth + 1) * ID]) in names.value:
                    depth, head = depth + 1, below
                if depth < len(sizes):
                    rows.append((below, head, names.value[head], depth, conv_id, path[depth * ID:], sizes[depth:]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SUFFIX)], schema=SUFFIX)

    return paths.mapInArrow(place, "container binary, head binary, head_conv_id long, head_depth long, conv_id long, "
                                   "path binary, sizes array<int>")


SUFFIX = pa.schema([("container", pa.binary()), ("head", pa.binary()), ("head_conv_id", pa.int64()), ("head_depth", pa.int64()),
                    ("conv_id", pa.int64()), ("path", pa.binary()), ("sizes", pa.list_(pa.int32()))])


def _sweep(rows: pa.Table) -> pa.RecordBatch:
    """All nodes of whole containers, whose suffixes are sorted by path.

    A suffix opens a new node at each depth at which it differs from the one before it.  What
    a node holds by itself is put down to the suffix that opened it; a subtree's sum is then
    the sum, over its suffixes, of what they opened at this depth and below.
    """
    turns = rows["sizes"].combine_chunks()
    length = np.diff(turns.offsets.to_numpy())
    row = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    ids = np.frombuffer(b"".join(rows["path"].to_pylist()), f"V{ID}")
    order = np.lexsort((row, depth))  # the members of a node in a row
    opens = np.ones(len(order), bool)
    known = ids.view(np.uint64).reshape(-1, 2)[order]
    opens[1:] = (known[1:] != known[:-1]).any(1)
    starts = np.flatnonzero(opens)
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(opens) - 1
    opener = order[starts]  # the turn that opened each node

    n_convs = np.diff(starts, append=len(order))
    conv_ids = rows["conv_id"].to_numpy()
    conv_id = np.minimum.reduceat(conv_ids[row[order]], starts)
    below = depth[opener] > 0
    parent = np.where(below, node[opener - 1], -1)
    n_children = np.bincount(parent[below], minlength=len(starts))

    def subtree(own: np.ndarray) -> np.ndarray:
        opened = np.zeros(len(row) + 1, np.int64)
        opened[opener] = own
        after = np.cumsum(opened[::-1])[::-1]  # of this turn and all later ones
        ends = np.repeat(np.cumsum(length), length)
        return np.add.reduceat((after[:-1] - after[ends])[order], starts)

    saved = subtree((n_convs - 1) * turns.flatten().to_numpy()[opener])
    leaves = subtree((n_children == 0).astype(np.int64))
    first = row[opener]
    head = rows["head"].take(pa.array(first)).to_pylist()
    parent_id = [ids[opener[p]].tobytes() if p >= 0 else h for p, h in zip(parent.tolist(), head)]
    return pa.record_batch([
        pa.array([x.tobytes() for x in ids[opener]], pa.binary()), pa.array(parent_id, pa.binary()), conv_id,
        depth[opener] + rows["head_depth"].to_numpy()[first] + 1,
        np.where(below, conv_id[parent], rows["head_conv_id"].to_numpy()[first]),
        n_convs, n_children, leaves, saved], names=[c.split()[0] for c in NODE.split(", ")])


def _nodes(suffixes: DataFrame) -> DataFrame:
    """Nodes below the heads: containers are dealt out, sorted and swept one batch of whole ones after the other."""
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = pa.Table.from_batches([], SUFFIX)
        for batch in batches:
            rest = pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(SUFFIX)])
            others = np.flatnonzero(pc.not_equal(rest["container"], rest["container"][-1]))
            if len(others):  # the last container may go on in the next batch
                yield _sweep(rest[:others[-1] + 1])
                rest = rest[others[-1] + 1:]
        if len(rest):
            yield _sweep(rest)

    return stored(suffixes.repartition("container").sortWithinPartitions("container", "path").mapInArrow(sweep, NODE), "trie-nodes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                container: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation is its turns in the order of
    ``turn``, null first; equal numbers are put in an arbitrary but fixed order, and repeated
    rows are turns of their own.  A null role or text counts as empty.  ``conversations``
    may name conversations (``conv_id``) without any turn.

    A node stands for all conversations that begin with the same turns; the root has no turn.
    ``nodes``: ``node_id``, ``parent_id`` (root: null), ``conv_id`` (smallest member), ``depth``
    (turns), ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, itself included) and ``saved_bytes`` (text that need not be
    stored or computed again in its subtree: for each node, that of its last turn times its
    members but one).  ``ends``: ``conv_id, node_id``.  Without conversations both are empty.

    Prefixes that more than ``container`` conversations share become heads and burst: their
    members are dealt out by their next turn.  Every other group of suffixes is one
    container, sorted and swept in one task.  So no task gets a group that grows with the
    table, and copies of one conversation only count at their heads.
    """
    spark = turns.sparkSession
    paths = _paths(turns, conversations)
    heads = _heads(paths, container)
    ends = paths.select("conv_id", F.when(F.size("sizes") > 0, F.substring("path", -ID, ID)).otherwise(F.lit(ROOT)).alias("node_id"))
    if not heads:
        return spark.createDataFrame([], NODE), ends
    nodes = _nodes(_placed(paths, heads))
    below = nodes.join(F.broadcast(spark.createDataFrame([(k,) for k in heads], "parent_id binary")), "parent_id", "left_semi")
    sums = {bytes(r.parent_id): r for r in below.groupBy("parent_id").agg(  # a row per head
        F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved")).collect()}
    for key, head in heads.items():
        own = sums.get(key)
        head |= {"n_children": own.n if own else 0, "n_leaves": own.leaves if own else 0,
                 "saved_bytes": (own.saved if own else 0) + (head["n_convs"] - 1) * head["size"],
                 "parent_conv_id": heads[head["parent_id"]]["conv_id"] if key else None}
    for key, head in reversed(heads.items()):  # deepest first
        head["n_leaves"] = head["n_leaves"] or 1
        if key:
            parent = heads[head["parent_id"]]
            parent["n_children"] += 1
            parent["n_leaves"] += head["n_leaves"]
            parent["saved_bytes"] += head["saved_bytes"]
    columns = [c.split()[0] for c in NODE.split(", ")]
    return nodes.unionByName(spark.createDataFrame([tuple(h[c] for c in columns) for h in heads.values()], NODE)), ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``node_id`` and ``ids_sha256``: SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Sorted stretches of each list are joined first, by all tasks; a digest then reads the
    stretches in order, so that a list of any length passes through without being held.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[bytes, int, list[str]]] = []
            for node, conv_id in zip(batch["node_id"].to_pylist(), batch["conv_id"].to_pylist()):
                if not parts or parts[-1][0] != node:
                    parts.append((node, conv_id, []))
                parts[-1][2].append(str(conv_id))
            yield pa.record_batch([pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.int64()),
                                   pa.array([",".join(p[2]) for p in parts])], names=["node_id", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for name, ids in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist()):
                if name == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node_id", "ids_sha256"])
        if state:
            yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], names=["node_id", "ids_sha256"])

    parts = ends.repartitionByRange("node_id", "conv_id").sortWithinPartitions("node_id", "conv_id").mapInArrow(
        join, "node_id binary, first long, ids string")
    return parts.repartition("node_id").sortWithinPartitions("node_id", "first").mapInArrow(digest, "node_id binary, ids_sha256 string")
