"""A trie of conversations: how many share each opening, and what sharing it would save.

A node is a distinct sequence of first turns, named by a digest of it. Each conversation is a path from the root,
the empty opening. After Spark has counted the nodes, shards of whole paths are summed up locally: a minimal perfect
hash gives each distinct digest of a shard a slot, counts are scattered into flat arrays by slot, and values flow
from child to parent slots, deepest nodes first. Sums of a node from several shards add up to its total, so a node
that a third of all conversations share needs no single place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chartlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
ROOT, ABOVE_ROOT = bytes(16), b"\xff" * 16
#: Steps of paths that a task sums up at a time, and rows that it sends at a time.
SHARD_STEPS, SENT_ROWS = 1 << 20, 1 << 14

Steps = tuple[np.ndarray, ...]  # conversation, depth, node, parent, values


class DigestSlots:
    """A minimal perfect hash of distinct 16-byte digests: each gets one of the slots 0 to n - 1.

    Digests alone at their place in a table keep it; the others move on to the next, smaller table. Each slot keeps
    its digest, so a digest from elsewhere is told apart from the one that owns the slot."""

    def __init__(self, digests: np.ndarray):
        self.tables: list[np.ndarray] = []
        rest, used = digests, 0
        while len(rest):
            at = self._places(rest, len(self.tables), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            self.tables.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            used += int(alone.sum())
            rest = rest[~alone[at]]
        self.digests = np.zeros_like(digests)
        self.digests[self._candidates(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, table: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(2 * table + 1) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    def _candidates(self, digests: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(digests), -1), np.arange(len(digests))
        for i, table in enumerate(self.tables):
            slots[rest] = table[self._places(digests[rest], i, len(table))]
            rest = rest[slots[rest] < 0]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        found = self._candidates(digests)
        return np.where((found >= 0) & (self.digests[found] == digests).all(axis=1), found, -1)


def subtree_sums(depths: np.ndarray, nodes: np.ndarray, parents: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct node of some path steps once, and the sums of ``values`` over those steps below or at it."""
    _, first = np.unique(np.ascontiguousarray(nodes).view("u8,u8").ravel(), return_index=True)
    table = DigestSlots(nodes[first])
    totals = np.zeros((len(first), values.shape[1]), np.int64)
    np.add.at(totals, table.slots(nodes), values)
    parent_slot, depth = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    slot = table.slots(nodes[first])
    parent_slot[slot], depth[slot] = table.slots(parents[first]), depths[first]
    order = np.argsort(-depth, kind="stable")
    order = order[parent_slot[order] >= 0]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        np.add.at(totals, parent_slot[level], totals[level])
    return table.digests, totals


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps of each conversation's path; its turns come in order, after a row without a turn."""
    names = ["conv_id", "depth", "node", "parent", "n_words", "last"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    steps: list[tuple] = []
    step = None

    def sent() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*steps) if steps else [()] * 6, types)], names)

    for batch in batches:
        for conv, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "n_words"))):
            new = step is None or step[0] != conv
            if step is not None and (new or turn is not None):
                steps.append((*step, new))
            if new:
                step = conv, 0, ROOT, ABOVE_ROOT, 0
            if turn is not None:
                if new:
                    steps.append((*step, False))
                _, depth, node, _, _ = step
                step = conv, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), node, words
        if len(steps) >= SENT_ROWS:
            yield sent()
            steps = []
    if step is not None:
        steps.append((*step, True))
    yield sent()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Steps]:
    """Steps in bounded shards of whole conversations; one longer than a shard comes in pieces, each by itself."""
    def digests(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)

    held: list[Steps] = []
    unended = None
    for batch in batches:
        conv, depth, leaves, saved = (batch.column(c).to_numpy() for c in ("conv_id", "depth", "n_leaves", "saved_tokens"))
        rows = conv, depth, digests(batch.column("node")), digests(batch.column("parent")), np.column_stack([leaves, saved])
        if unended is not None:
            n = int((conv == unended).sum())
            if n:
                yield tuple(c[:n] for c in rows)
            if n == len(conv):
                continue
            rows, unended = tuple(c[n:] for c in rows), None
        held.append(rows)
        if sum(len(h[0]) for h in held) >= SHARD_STEPS:
            rows = tuple(np.concatenate(c) for c in zip(*held))
            begin = int(np.argmax(rows[0] == rows[0][-1]))
            yield tuple(c[:begin or None] for c in rows)
            held, unended = ([tuple(c[begin:] for c in rows)], None) if begin else ([], rows[0][0])
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums per node. Conversations come with their deepest steps first, so what the pieces of a long one
    hold can be added to the step above them."""
    below: tuple | None = None
    for conv, depths, nodes, parents, values in _shards(batches):
        if below is not None and below[0] == conv[0]:
            values[0] += below[1]
        below = conv[-1], values.sum(axis=0)
        digests, totals = subtree_sums(depths, nodes, parents, values)
        yield pa.RecordBatch.from_arrays([pa.array([d.tobytes() for d in digests], pa.binary()), *(pa.array(c) for c in totals.T)], ["node", "n_leaves", "saved_tokens"])


def _list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of the conversations that end at a node, in order, as comma-joined text; one piece per node and batch."""
    for batch in batches:
        nodes, convs = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        begins = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
        texts = [",".join(map(str, convs[a:b])) for a, b in zip(begins, [*begins[1:], len(nodes)])]
        yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in begins], pa.binary()), pa.array([convs[i] for i in begins], pa.int64()), pa.array(texts, pa.string())],
                                         ["node", "first", "ids"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, from its pieces in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _named(done)
    yield _named([] if node is None else [(node, digest.hexdigest())])


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id long, turn long, role, text), one row per node.

    Turns are ordered by their number, null first, equal numbers by a digest of role and text. A null role or text is
    empty. ``conversations`` (conv_id) may name further ones; those without turns are members of the root alone. Rows
    with a null conv_id are left out. Repeated rows are turns of their own. No other input column is read. Without any conversation there
    is no node.

    Returns node and parent_node (binary digests; null above the root), conv_id (the smallest member), depth,
    parent_conv_id (the parent's conv_id), n_convs (members: conversations that start so), n_children, n_leaves
    (childless nodes at or below), saved_tokens (for each node at or below, the words of its last turn times its
    members but one) and ends_sha256 (of the comma-joined numbers of the conversations that end here, ascending)."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    turns = turns.where(F.col("conv_id").isNotNull())
    # Only a digest of each turn is moved. The role's length keeps role and text apart.
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id")).dropna()
    keyed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), "turn", digest.alias("digest"),
                         F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    starts = ids.distinct().select(F.col("conv_id").cast("long"), F.lit(False), F.lit(None).cast("long"), F.lit(None).cast("binary"), F.lit(0).cast("long"))
    ordered = keyed.union(starts).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "digest")
    paths = stored(ordered.select("conv_id", "digest", "n_words").mapInArrow(_follow, "conv_id long, depth long, node binary, parent binary, n_words long, last boolean"), "trie-paths")

    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent_node"), F.count(F.lit(1)).alias("n_convs"),
        F.max("n_words").alias("n_words"), F.count_if("last").alias("n_ends")), "trie-nodes")
    # A node's values enter the sums once, on the path of its smallest member; member and depth name the node.
    adds = nodes.select("conv_id", "depth", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    steps = (paths.select("conv_id", "depth", "node", "parent").join(adds, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"])
             .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")))
    sums = steps.mapInArrow(_sum_shards, "node binary, n_leaves long, saved_tokens long").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = paths.where("last").select("node", "conv_id").repartitionByRange("conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ends.mapInArrow(_list_pieces, "node binary, first long, ids string")
    lists = pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(_list_digests, "node binary, ends_sha256 string")

    children = nodes.groupBy("parent_node").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent_node", "node")
    full = stored(nodes.join(sums, "node").join(children, "node", "left").join(lists, "node", "left"), "trie-sums")
    above = nodes.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    return full.join(above, "parent_node", "left").select(
        "node", F.when(F.col("depth") > 0, F.col("parent_node")).alias("parent_node"), "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
