"""A trie of the turns that conversations begin with, and what sharing them saves.

Conversations that were branched from one another repeat the same first turns.
Every distinct run of first turns is a node; its figures say how many
conversations go through it and how many tokens need not be kept twice.

The conversations are laid out by their first turns, so that each task holds
whole branches.  A task numbers the turns it has, packs them into a double-array
trie and walks all its conversations through it at once.  Nodes near the root
occur in many tasks; their partial figures are added up over all of them.

What is summed over a subtree can be summed over conversations instead, so no
step goes up the trie level by level.  A node belongs to its smallest
conversation, and that one then owns all nodes from there to its end.  What a
conversation has before the first node it owns it shares with smaller ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.stored import stored
from logweave.operators.running import Agg, running_aggregates

#: Turns of a conversation in one row; a longer one has several rows.
BLOCK = 256
#: Turn numbers that are ordered in one task.
SLICE = 1024
KEY = ["k1", "k2"]


class DoubleArray:
    """A trie in two arrays: from node s, symbol c leads to node t = base[s] + c, if check[t] is s."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        """Pack sequences of dense symbols: sequence i is ``symbols[offsets[i]:offsets[i + 1]]``.  Node 0 is the root."""
        self.symbols, self.offsets = symbols, offsets
        self.alphabet = int(symbols.max(initial=0)) + 1
        self.base, self.check = np.zeros(self.alphabet + 1, np.int64), np.full(self.alphabet + 1, -1, np.int64)
        self.check[0] = 0
        nodes = np.zeros(len(offsets) - 1, np.int64)
        for rows, c in self._levels():
            pairs, back = np.unique(nodes[rows] * self.alphabet + c, return_inverse=True)
            nodes[rows] = self._add(pairs // self.alphabet, pairs % self.alphabet)[back]

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the sequences that reach it and their symbols there."""
        length = np.diff(self.offsets)
        rows = np.arange(len(length))
        for depth in range(int(length.max(initial=0))):
            rows = rows[length[rows] > depth]
            yield rows, self.symbols[self.offsets[rows] + depth]

    def _add(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Give each (parent, symbol) a free place, with one base for all children of a parent."""
        begins = np.flatnonzero(np.diff(parents, prepend=-1))
        count = np.diff(begins, append=len(parents))
        places = np.empty(len(parents), np.int64)
        for begin, n in zip(begins[count > 1], count[count > 1]):
            children = symbols[begin:begin + n]
            places[begin:begin + n] = self._first_fit(children) + children
            self.check[places[begin:begin + n]] = parents[begin]
        alone = begins[count == 1]  # an only child fits anywhere
        self._grow(len(alone))
        places[alone] = np.flatnonzero(self.check < 0)[:len(alone)]
        self.check[places[alone]] = parents[alone]
        self.base[parents] = places - symbols
        return places

    def _first_fit(self, children: np.ndarray) -> int:
        spread = children - children[0]
        self._grow(int(spread[-1]) + 1)
        free = np.flatnonzero(self.check[:len(self.check) - spread[-1]] < 0)
        for some in range(0, len(free), 64):
            fits = (self.check[free[some:some + 64, None] + spread] < 0).all(axis=1)
            if fits.any():
                return int(free[some + fits.argmax()] - children[0])
        end = len(self.check)
        self._extend(int(spread[-1]) + 1)
        return int(end - children[0])

    def _grow(self, needed: int) -> None:
        if (self.check < 0).sum() < needed:
            self._extend(max(needed, len(self.check)))

    def _extend(self, by: int) -> None:
        self.base = np.append(self.base, np.zeros(by, np.int64))
        self.check = np.append(self.check, np.full(by, -1, np.int64))

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Lead all sequences through the trie: for each depth the sequences, their places in ``symbols`` and their nodes."""
        nodes = np.zeros(len(self.offsets) - 1, np.int64)
        for depth, (rows, c) in enumerate(self._levels()):
            after = self.base[nodes[rows]] + c
            assert (self.check[after] == nodes[rows]).all()
            nodes[rows] = after
            yield rows, self.offsets[rows] + depth, after


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Up to ``BLOCK`` turns of a conversation in a row, with what comes before them.

    Turns are two 64-bit digests with their depth; the digests of a node are
    those of its turns, combined by exclusive or.
    """
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = [F.col("turn"), F.col("role"), F.col("text")]  # nulls come first
    piece = F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(1 << 62)))
    placed = running_aggregates(said, ["conv_id"], in_order, piece, [Agg("depth", "sum", F.lit(1).cast("long"))]).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("h1"), F.xxhash64("text", "role", "depth").alias("h2"))
    blocks = placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "h1", "h2", "bytes"))).alias("t"),
        *(F.bit_xor(h).alias(h) for h in ("h1", "h2")), F.sum("bytes").alias("bytes"))
    if conversations is not None:
        blocks = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(blocks, "conv_id", "full")
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def or_zero(c):
        return F.coalesce(c, F.lit(0).cast("long"))

    return blocks.select(
        "conv_id", (or_zero(F.col("block")) * BLOCK).alias("start"),
        *(or_zero(F.bit_xor(f"h{i}").over(before)).alias(f"k{i}") for i in (1, 2)),
        or_zero(F.sum("bytes").over(before)).alias("before"),
        *(or_zero(F.bit_xor(f"h{i}").over(whole)).alias(f"end{i}") for i in (1, 2)),
        or_zero(F.sum("bytes").over(whole)).alias("total"),
        *(F.coalesce(F.col(f"t.{c}"), F.array().cast("array<long>")).alias(f"t_{c}") for c in ("h1", "h2", "bytes")))


class _Shard:
    """The trie of one Arrow batch of blocks, and the running figures along each."""

    def __init__(self, batch: pa.RecordBatch):
        def column(name: str) -> np.ndarray:
            return batch.column(name).to_numpy(zero_copy_only=False)

        lists = batch.column("t_h1")
        length = np.asarray(lists.value_lengths(), np.int64)
        self.conv, start = column("conv_id"), column("start")
        # What precedes a block comes first in its row, as if it were a turn; in a first block it is the root.
        self.offsets = np.append(0, np.cumsum(length + 1))
        heads = self.offsets[:-1]
        turn = np.ones(self.offsets[-1], bool)
        turn[heads] = False

        def joined(head: np.ndarray, name: str) -> np.ndarray:
            out = np.empty(len(turn), np.int64)
            out[heads], out[turn] = head, batch.column(name).flatten().to_numpy(zero_copy_only=False)
            return out

        h1, h2 = joined(column("k1"), "t_h1"), joined(column("k2"), "t_h2")
        self.bytes = joined(np.zeros(len(heads), np.int64), "t_bytes")
        pairs = np.stack([h1, h2], axis=1)
        _, symbols = np.unique(pairs, axis=0, return_inverse=True)
        self.trie = DoubleArray(symbols.reshape(-1).astype(np.int64), self.offsets)

        row = np.repeat(np.arange(len(heads)), length + 1)
        self.k1, self.k2 = (self._along(h, row, np.bitwise_xor) for h in (h1, h2))
        self.before = self._along(self.bytes, row, np.add) - self.bytes + column("before")[row]
        self.depth = np.arange(len(turn)) - heads[row] + start[row]
        self.is_node = turn | (start[row] == 0)

    def _along(self, values: np.ndarray, row: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """The values of each row so far, combined by an operation that can be undone."""
        so_far = combine.accumulate(values)
        earlier = np.append(0, so_far)[self.offsets[:-1]][row]
        return so_far ^ earlier if combine is np.bitwise_xor else so_far - earlier

    def nodes(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth: rows, their places, their node's number there, and the place of one row of each node."""
        for rows, places, after in self.trie.walk():
            wanted = self.is_node[places]
            if wanted.any():
                rows, places = rows[wanted], places[wanted]
                _, first, number = np.unique(after[wanted], return_index=True, return_inverse=True)
                yield rows, places, number, places[first]


def _find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard = _Shard(batch)
        for rows, places, number, one in shard.nodes():
            smallest = np.full(len(one), np.iinfo(np.int64).max)
            np.minimum.at(smallest, number, shard.conv[rows])
            parent = np.where(shard.depth[one] > 0, one - 1, one)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (shard.k1[one], shard.k2[one], shard.k1[parent], shard.k2[parent], shard.depth[one],
                                       shard.before[one], smallest, np.bincount(number))],
                ["k1", "k2", "parent1", "parent2", "depth", "before", "conv_id", "n_convs"])


def _sum_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard = _Shard(batch)
        shared, leaf = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shared", "leaf"))
        for rows, places, number, one in shard.nodes():
            saved, leaves = np.zeros((2, len(one)), np.int64)
            np.add.at(saved, number, np.maximum(shared[rows] - shard.before[places], 0))
            np.add.at(leaves, number, leaf[rows])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shard.k1[one], shard.k2[one], saved, leaves)],
                                             ["k1", "k2", "saved_tokens", "n_leaves"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted, and no more than a batch is held."""
    key, digest = None, None
    for batch in batches:
        k1, k2, ids = (batch.column(i).to_numpy() for i in range(3))
        begins = np.flatnonzero(np.diff(k1, prepend=k1[:1]) | np.diff(k2, prepend=k2[:1]))
        done = []
        for begin, end in zip([0, *begins], [*begins, len(ids)]):
            text = ",".join(map(str, ids[begin:end])).encode()
            if (k1[begin], k2[begin]) == key:
                digest.update(b"," + text)
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (k1[begin], k2[begin]), hashlib.sha256(text)
        yield _hashes(done)
    if key is not None:
        yield _hashes([(*key, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["k1", "k2", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over all conversations.

    ``turns``: conv_id, turn, role, text.  Turns go by number, null first, then
    by role and text; a null role or text is empty, and a repeated row is a
    repeated turn.  Rows without conv_id are left out.  ``conversations`` names
    conversations that count although they may have no turns; others without turns don't exist.

    Returns for each node conv_id (the smallest of its conversations), depth
    (turns from the root, which has none), parent_conv_id, n_convs, n_children,
    n_leaves (nodes without children at or under it), saved_tokens (UTF-8
    bytes, over all nodes at or under it, of a node's last turn times its
    conversations but one) and ends_sha256 (of the ids of the conversations
    that end here, rising and comma-joined).  Without conversations there is no row.
    """
    blocks = _blocks(turns, conversations)
    first = [F.get(F.col("t_h1"), F.lit(i)) for i in range(3)]
    blocks = stored(blocks.repartitionByRange("k1", *first, "conv_id"), "conversation-turns")

    found = blocks.mapInArrow(_find_nodes, "k1 long, k2 long, parent1 long, parent2 long, depth long, before long, conv_id long, n_convs long")
    nodes = found.groupBy(*KEY).agg(
        *(F.min(c).alias(c) for c in ("parent1", "parent2", "depth", "before", "conv_id")), F.sum("n_convs").alias("n_convs"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent1").alias("k1"), F.col("parent2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "trie-nodes")

    owners = nodes.groupBy("conv_id").agg(F.min("before").alias("owned"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shared = blocks.join(owners, "conv_id", "left").withColumns(
        {"shared": F.coalesce("owned", "total"), "leaf": F.coalesce("leaf", F.lit(0).cast("long"))}).drop("owned")
    sums = shared.mapInArrow(_sum_branches, "k1 long, k2 long, saved_tokens long, n_leaves long").groupBy(*KEY).agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    ends = blocks.where("start = 0").select(F.col("end1").alias("k1"), F.col("end2").alias("k2"), "conv_id")
    ends = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(_hash_ids, "k1 long, k2 long, ends_sha256 string")
    parents = nodes.select(F.col("k1").alias("parent1"), F.col("k2").alias("parent2"), F.col("conv_id").alias("above"))
    return nodes.join(sums, KEY).join(ends, KEY, "left").join(parents, ["parent1", "parent2"]).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
