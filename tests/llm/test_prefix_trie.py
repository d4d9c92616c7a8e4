"""The trie against a plain one in dictionaries, on small tables of made-up chat turns."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from barlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, name string, roots string"


def plain_trie(conversations):
    """`conversations`: lists of (role, text) by id."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def rows_of(conversations):
    return [(conv, k * 3, *turn, 7, "n", "r") for conv, turns in conversations.items() for k, turn in enumerate(turns)]


def found_trie(*tables):
    return sorted(map(tuple, prefix_trie.prefix_trie(*tables).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("task_turns", [1024, 4])
def test_trie_equals_a_plain_one(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefix_trie, "TASK_TURNS", task_turns)
    dice = random.Random(5)
    conversations = {}
    for conv in range(60):
        start = conversations[dice.randrange(conv)][: dice.randrange(20)] if conv else []
        conversations[conv] = start + [("user" if dice.random() < 0.5 else "é", f"t{dice.randrange(3)}") for _ in range(dice.randrange(9))]
    conversations |= {100 + k: [("user", "hello")] * 17 for k in range(300)}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_trie(turns, ids) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, 0, None, "a"), (1, None, "u", None), (1, None, "u", None), (2, 5, "u", ""), (2, 5, "u", ""), (2, 9, "", "a"), (3, 1, "ua", ""), (None, 1, "u", "x"), (4, 1, "u", "x" * 300_000)]
    turns = spark.createDataFrame([(*r, 7, "n", "r") for r in rows], SCHEMA)
    same = [("u", ""), ("u", ""), ("", "a")]
    assert found_trie(turns) == plain_trie({1: same, 2: same, 3: [("ua", "")], 4: [("u", "x" * 300_000)]})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    only_ids = spark.createDataFrame([(3,), (8,), (None,)], "conv_id long")
    assert found_trie(turns.where(F.lit(False)), only_ids) == plain_trie({3: [], 8: []})
