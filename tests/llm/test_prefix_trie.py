"""The prefix trie against a brute-force version, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tiffin.llm.prefix_trie import DoubleArray, conversation_turns, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, key string, depth int"


def brute_force(conversations: dict[int, tuple]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[p] for p in below[path])
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == p).encode()).hexdigest())
            for p, m in members.items()}


def made_up(count: int) -> dict[int, tuple]:
    rng = random.Random(count)
    texts = ["", "yes", "no", "Ünï", "a:b", *(f"text {k}" for k in range(40))]
    out = {k: tuple((rng.choice(["user", ""]), rng.choice(texts[:rng.choice([2, 5, 45])])) for _ in range(rng.choice([0, 1, 2, 3, 9])))
           for k in range(count)}
    popular = (("user", "hello"), ("assistant", "hello"))
    out |= {count + 7 * k: popular[:k % 3] for k in range(count)}
    return out | {-5: popular * 200}


@pytest.mark.parametrize("shard", [1, 7, 10_000])
def test_nodes_equal_brute_force(spark, shard):
    """Small shards share many upper nodes."""
    conversations = made_up(300)
    table = spark.createDataFrame([(c, list(t), "k", 0) for c, t in conversations.items()] + [(None, [], "k", 0)], SCHEMA)
    records = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(shard))
    try:
        got = [tuple(r) for r in prefix_nodes(table).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
    expected = brute_force(conversations)
    assert len(got) == len(set(got)) == len(expected) and set(got) == expected


def test_tables_without_turns(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    only_root = prefix_nodes(spark.createDataFrame([(4, None, "k", 0), (3, [], "k", 0)], SCHEMA)).collect()
    assert [tuple(r) for r in only_root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]


def test_turns_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "b", "x"), (1, None, None, "first"), (1, 0, "a", None), (1, 2, "b", "x"), (2, 0, "a", "y")],
                                 "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversation_turns(rows).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("b", "x"), ("b", "x")], 2: [("a", "y")]}


def test_double_array_keeps_every_child_apart():
    rng = np.random.default_rng(0)
    first = np.concatenate([[0], np.cumsum(rng.integers(0, 6, 400))])
    turns = rng.integers(0, 60, first[-1])
    trie = DoubleArray(turns, first)
    seen: dict[int, tuple] = {0: ()}
    for depth, (rows, cells) in enumerate(trie.visits(turns, first), 1):
        for row, cell in zip(rows.tolist(), cells.tolist()):
            path = tuple(turns[first[row]:first[row] + depth].tolist())
            assert seen.setdefault(cell, path) == path
    assert len(set(seen.values())) == len(seen)
    with pytest.raises(KeyError):
        list(trie.visits(np.array([59, 59, 59]), np.array([0, 3])))
