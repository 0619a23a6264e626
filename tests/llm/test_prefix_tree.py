"""The tree of conversation beginnings against a walk over all of them."""

import hashlib
import random
from collections import defaultdict

import pytest

from textcalc.llm import prefix_tree as tree


def brute_force(talks):
    members = defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("per_task", [tree.PER_TASK, 40])
def test_tree_equals_brute_force(spark, per_task):
    # Made-up turns with many shared beginnings, nulls, a long text and a conversation without turns.
    rng = random.Random(2)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["a", "bé", "", "long " * 900])) for _ in range(rng.choice([1, 2, 5]))] for c in rng.sample(range(-50, 90_000), 120)}
    talks[500_000] = []
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    convs = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert set(map(tuple, tree.prefix_tree(turns, convs, per_task).collect())) == brute_force(talks)


def test_empty_tables_and_repeated_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert tree.prefix_tree(spark.createDataFrame([], schema)).count() == 0
    twice = tree.prefix_tree(spark.createDataFrame([(1, 0, "user", "hi")] * 2, schema)).collect()
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in twice) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_joins_alone_give_the_same_sums(spark):
    arcs = [(i, 0, i + 1 if i < 99 else None, 0 if i < 99 else None, i, 1) for i in range(100)]
    got = {r.conv: (r.leaves, r.saved) for r in tree.doubled(spark.createDataFrame(arcs, tree.ARCS)).collect()}
    assert got == {i: (sum(range(i, 100)), 100 - i) for i in range(100)}
