"""The conversation trie against a trie built turn by turn, on made-up conversations."""

import hashlib
import random

import pytest

from linestats.llm.prefix_trie import prefix_trie


def brute_force(paths):
    """``paths``: conversation id -> list of (role, text)."""
    nodes = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(conv)
    rows = []
    for node, members in nodes.items():
        below = [x for x in nodes if x[: len(node)] == node]
        parents = {x[:-1] for x in nodes if x}
        ends = sorted(c for c in members if len(paths[c]) == len(node))
        rows.append((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
            sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
            sum((len(nodes[x]) - 1) * len(x[-1][1]) for x in below if x),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def paths():
    rng = random.Random(5)
    made = {}
    for conv in range(150):
        turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no", "", "Ünï \U0001f600"])) for _ in range(rng.choice([1, 2, 3, 6]))]
        made[conv * 7 - 20] = turns
    for conv in range(2000, 2090):  # many equal conversations
        made[conv] = [("user", "hello"), ("assistant", "hello yourself")]
    made[3000] = [("user", "on"), ("user", "and")] * 100  # a very long one
    return made


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie_equals_brute_force(spark, paths, shards):
    rows = [(c, None if i == 0 else i, r or None, t or None, 1) for c, path in paths.items() for i, (r, t) in enumerate(path)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_convs int").repartition(5)
    ids = spark.createDataFrame([(5001,), (5002,), (None,), (2000,)], "conv_id long")
    got = prefix_trie(turns, ids, shards).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(paths | {5001: [], 5002: []})


def test_trie_of_odd_input(spark):
    kinds = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], kinds)).count() == 0
    # A repeated row is a turn of its own; a row without a conversation is left out.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "b")]
    got = prefix_trie(spark.createDataFrame(rows, kinds)).collect()
    assert sorted((r.depth, r.n_convs) for r in got) == [(0, 1), (1, 1), (2, 1)]
