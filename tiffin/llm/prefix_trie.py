"""Shared beginnings of conversations: one node for each distinct run of first turns.

Conversations are sorted by their turns and dealt to tasks by range, so a batch of them
is a shard of neighbours in the trie.  Each shard becomes a double array: the child of a
node by a turn lies at the node's BASE plus the turn's number, and CHECK names its parent.
Only nodes on the way to a shard's first or last conversation can have members in other
shards as well.  These upper nodes are few; their parts are merged across all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.stages import Stages

FREE = -1
# Free cells before the end of the array that are tried for the children of a node.
NEAR_END = 4096
# Ids of conversations with equal turns are joined to text for this many neighbouring ids at once.
ID_BITS = 9
EMPTY_SHA256 = hashlib.sha256().hexdigest()
_PARTS = ("shard long, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, bytes long, "
          "n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string")


def conversation_turns(rows: DataFrame, *by: str) -> DataFrame:
    """One row per conversation: ``conv_id``, the columns ``by`` and its ``turns`` (role, text) in order.

    Turns are ordered by ``turn``, nulls first, then by role and text.  A null role or text
    is an empty one.  Repeated rows are repeated turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    return rows.groupBy("conv_id", *by).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


# --- double arrays -------------------------------------------------------------------

class DoubleArray:
    """The trie of sequences ``first[k]:first[k + 1]`` of small numbers; cell 0 is the root."""

    def __init__(self, turns: np.ndarray, first: np.ndarray):
        self.width = int(turns.max(initial=0)) + 1
        self.base = np.zeros(2 * (len(turns) + self.width) + 1, np.int64)
        self.check = np.full(len(self.base), FREE, np.int64)
        self.check[0], self.end = 0, 1
        for rows, nodes, steps in self._walk(turns, first):
            self._add_children(*divmod(np.unique(nodes * self.width + steps), self.width))

    def _walk(self, turns: np.ndarray, first: np.ndarray):
        """Per depth: the sequences that go on, the nodes they have reached and their next turns."""
        cells, lengths = np.zeros(len(first) - 1, np.int64), np.diff(first)
        for depth in range(lengths.max(initial=0)):
            rows = np.flatnonzero(lengths > depth)
            steps = turns[first[rows] + depth]
            yield rows, cells[rows], steps
            cells[rows] = self.base[cells[rows]] + steps

    def _grow(self, cells: int) -> None:
        if self.end + cells > len(self.base):
            more = len(self.base) + cells
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def _add_children(self, parents: np.ndarray, steps: np.ndarray) -> None:
        """Place the children (parent, turn), sorted by both, of nodes that have none yet."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = steps[start:start + size]
            self._grow(self.width + 1)
            near = max(1, self.end - NEAR_END)
            cells = np.append(np.flatnonzero(self.check[near:self.end] == FREE) + near, self.end)
            bases = cells - own[0]
            for step in own[1:].tolist():
                bases = bases[self.check[bases + step] == FREE]
            self.base[parents[start]] = bases[0]
            self.check[bases[0] + own] = parents[start]
            self.end = max(self.end, int(bases[0] + own[-1]) + 1)
        alone = starts[sizes == 1]
        self._grow(len(alone))
        cells = np.flatnonzero(self.check[:self.end + len(alone)] == FREE)[:len(alone)]
        self.base[parents[alone]] = cells - steps[alone]
        self.check[cells] = parents[alone]
        self.end = max(self.end, int(cells.max(initial=0)) + 1)

    def visits(self, turns: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per depth from 1: the sequences that are long enough and the cells of their nodes."""
        for rows, nodes, steps in self._walk(turns, first):
            cells = self.base[nodes] + steps
            if (self.check[cells] != nodes).any():
                raise KeyError("a sequence is not in the trie")
            yield rows, cells


def _numbers(digests: np.ndarray) -> np.ndarray:
    """Dense numbers of digests by first appearance, so that siblings get near numbers."""
    _, seen, number = np.unique(digests, return_index=True, return_inverse=True)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(seen)] = np.arange(len(seen))
    return rank[number]


# --- one shard ---------------------------------------------------------------------------

def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per batch: each distinct conversation's row, smallest id, number of ids and their hash.

    The ids of one conversation may go on in the next batch.  The hash then goes on as
    well and stands in the last batch only.
    """
    batch, last, ends = next(batches, None), None, hashlib.sha256()
    while batch is not None:
        following = next(batches, None)
        names, texts = batch.column("name").to_pylist(), batch.column("ids").to_pylist()
        behind = following.column("name")[0].as_py() if following is not None and len(following) else None
        hashes, starts = [], []
        for k, (name, text) in enumerate(zip(names, texts)):
            if name == last:
                ends.update(b",")
            else:
                ends = hashlib.sha256()
            if name != last or not k:
                starts.append(k)
            ends.update(text.encode())
            last = name
            after = names[k + 1] if k + 1 < len(names) else behind
            if after != name:
                hashes.append(ends.hexdigest())
            elif k + 1 == len(names):
                hashes.append(None)
        if starts:
            conv_ids, counts = (batch.column(c).to_numpy() for c in ("conv_id", "n_convs"))
            yield (batch.column("turns").take(pa.array(starts)), np.minimum.reduceat(conv_ids, starts),
                   np.add.reduceat(counts, starts), hashes)
        batch = following


def _shard_nodes(shard: int, turns: pa.ListArray, conv_ids: np.ndarray, counts: np.ndarray, hashes: list) -> pa.RecordBatch:
    """All nodes of one shard; upper nodes once for each of its two outer conversations."""
    first = np.append(0, np.cumsum(turns.value_lengths().to_numpy()))
    digests = np.frombuffer(b"".join(turns.flatten().field("digest").to_pylist()), "V16")
    sizes = turns.flatten().field("bytes").to_numpy(zero_copy_only=False)
    order = np.argsort(np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first)), kind="stable")
    numbers = np.empty(len(order), np.int64)
    numbers[order] = _numbers(digests[order])
    trie = DoubleArray(numbers, first)

    cells = trie.end
    check = trie.check[:cells]
    n, conv, size, level = np.zeros((4, cells), np.int64)
    ends, outer = np.full(cells, None, object), [[0], [0]]
    conv[:] = np.iinfo(np.int64).max
    n[0], conv[0] = counts.sum(), conv_ids.min()
    last = np.zeros(len(conv_ids), np.int64)
    for depth, (rows, at) in enumerate(trie.visits(numbers, first), 1):
        np.add.at(n, at, counts[rows])
        np.minimum.at(conv, at, conv_ids[rows])
        size[at], level[at], last[rows] = sizes[first[rows] + depth - 1], depth, at
        for path, row in zip(outer, (0, len(conv_ids) - 1)):
            path += at[rows == row].tolist()
    ends[last] = hashes

    upper = np.zeros(cells, bool)
    upper[np.concatenate(outer)] = True
    nodes = np.flatnonzero(check != FREE)
    nodes = nodes[np.argsort(-level[nodes], kind="stable")]
    below = nodes[nodes != 0]
    children = np.bincount(check[below][~upper[below]], minlength=cells)
    leaves, saved = np.where(upper, 0, children == 0).astype(np.int64), np.where(upper, 0, (n - 1) * size)
    for part in np.split(below, np.flatnonzero(np.diff(level[below])) + 1):
        np.add.at(leaves, check[part], leaves[part])
        np.add.at(saved, check[part], saved[part])

    keys: dict[int, bytes] = {}
    for path, row in zip(outer, (0, len(conv_ids) - 1)):
        chain = hashlib.md5(usedforsecurity=False)
        for cell, at in zip(path, range(first[row] - 1, first[row + 1])):
            if cell:
                chain.update(digests[at].tobytes())
            keys[cell] = chain.digest()
    inner = nodes[~upper[nodes]]
    both = np.concatenate([inner, *outer]).astype(np.int64)
    shards = np.repeat([0, 2 * shard, 2 * shard + 1], [len(inner), *map(len, outer)])
    # The second path repeats the upper part of the first; its counts stand in the first only.
    again = np.concatenate([np.zeros(len(inner) + len(outer[0]), bool), np.isin(outer[1], outer[0])])
    known = both[:len(inner)][~upper[check[inner]]]
    parent_conv = [c if p else None for c, p in zip(conv[check[both]].tolist(), np.isin(both, known).tolist())]
    columns = [pa.array(shards, mask=np.arange(len(both)) < len(inner)),
               pa.array([keys.get(c) for c in both.tolist()], pa.binary()),
               pa.array([keys.get(p) if c else None for c, p in zip(both.tolist(), check[both].tolist())], pa.binary()),
               pa.array(conv[both]), pa.array(parent_conv, pa.int64()), pa.array(level[both]), pa.array(size[both]),
               *(pa.array(np.where(again, 0, part[both])) for part in (n, children, leaves, saved)),
               pa.array(ends[both].tolist(), pa.string())]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _PARTS.split(", ")])


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId() << 32
    for k, sequences in enumerate(_sequences(batches)):
        yield _shard_nodes(task + k, *sequences)


# --- all shards ----------------------------------------------------------------------------

def _merge_upper(parts: DataFrame, stages: Stages) -> DataFrame:
    """Upper nodes with the sums of their parts and of all upper nodes below them."""
    sums = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    merged = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("shard").alias("owner"), *(F.sum(c).alias(c) for c in sums),
        *(F.max(c).alias(c) for c in ("parent_key", "depth", "bytes", "ends_sha256")))
    children = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    merged = stages.keep(
        merged.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))),
        "upper")
    # Each upper node counts in one of the paths through it, for all nodes above it on that path.
    here = F.col("shard") == F.col("owner")
    path = Window.partitionBy("shard").orderBy(F.desc("depth"))
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("bytes")
    below = (parts.select("shard", "key")
             .join(merged.select("key", "owner", "depth", leaf.alias("leaf"), saved.alias("saved")), "key")
             .select("key", F.sum(F.when(here, F.col("leaf")).otherwise(0)).over(path).alias("leaf"),
                     F.sum(F.when(here, F.col("saved")).otherwise(0)).over(path).alias("saved"))
             .groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")))
    return (merged.join(below, "key").withColumn("n_leaves", F.col("n_leaves") + F.col("leaf"))
            .withColumn("saved_bytes", F.col("saved_bytes") + F.col("saved")))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The trie of conversations (``conv_id`` and ``turns``, an array of role and text).

    A node of depth d stands for the conversations that have the same first d turns, its
    members; all are members of the root.  Columns: ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_bytes`` (text bytes that sharing the subtree's turns saves) and
    ``ends_sha256`` (hash of the comma-joined ids of members without further turns).

    Each ``conv_id`` has one row.  Conversations with null or no turns belong to the
    root alone; rows with a null ``conv_id`` are left out.  No conversations, no nodes.
    """
    stages = Stages(conversations.sparkSession, "prefix-trie")
    turns = F.transform(F.coalesce("turns", F.expr("array()")), lambda t: F.struct(
        F.unhex(F.md5(F.concat_ws(":", F.char_length(t["role"]), t["role"], t["text"]))).alias("digest"),
        F.octet_length(t["text"]).cast("long").alias("bytes")))
    hashed = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), turns.alias("turns"))
              .withColumn("name", F.md5(F.concat_ws("", F.transform("turns", lambda t: F.hex(t["digest"]))))))
    # Conversations with equal turns meet as lists of ids, not one by one.
    alike = stages.keep(
        hashed.groupBy("name", F.shiftright("conv_id", ID_BITS).alias("range"))
        .agg(F.first("turns").alias("turns"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
             F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")), "alike")
    parts = stages.keep(
        alike.repartitionByRange("turns").sortWithinPartitions("turns", "range")
        .select("name", "turns", "conv_id", "n_convs", "ids").mapInArrow(_tries, _PARTS), "parts")
    upper = stages.keep(_merge_upper(parts.where("shard is not null"), stages), "merged")
    inner = parts.where("shard is null")
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below_upper = (inner.where("parent_key is not null").select("parent_key", *columns)
                   .unionByName(upper.select("parent_key", *columns)).join(parents, "parent_key", "left"))
    nodes = inner.where("parent_key is null").select("parent_conv_id", *columns).unionByName(
        below_upper.select("parent_conv_id", *columns))
    return nodes.select("conv_id", "depth", "parent_conv_id", *columns[2:-1],
                        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
