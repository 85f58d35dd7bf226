"""The tree of conversation openings against a brute-force one.  All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, size string"


def brute(chats: dict[int, list[tuple[str, str]]]) -> Counter:
    members: dict[tuple, list[int]] = {}
    for key, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return Counter(
        (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
            tuple(sorted(key for key in own if len(chats[key]) == len(node))),
        )
        for node, own in members.items()
    )


def found(spark, chats) -> Counter:
    rows = [(key, i, *turn, "own", "own") for key, turns in chats.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(key,) for key in chats], "conv_id long")
    tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids)
    return Counter((*row[:-1], tuple(row.ends)) for row in tree.collect())


def test_tree_matches_brute_force_over_several_bands(spark):
    rng, chats = random.Random(4), {}
    for key in range(60):
        base = chats[rng.randrange(key)] if key else []
        shared = base[: rng.randint(0, len(base))]
        chats[key] = shared + [(rng.choice(["user", "assistant"]), rng.choice("xyz") * rng.randint(0, 3)) for _ in range(rng.randint(0, 9))]
    # Longer than two heights of the upper tree, so totals pass through three levels.
    chats[100] = [("user", "same")] * (prefix_tree.HEIGHT**2 + 3)
    chats[101] = chats[100][:-2] + [("user", "other")]
    assert found(spark, chats) == brute(chats)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "", ""), (1, 2, "", "", "", ""), (1, 2, "", "", "", ""), (None, 1, "user", "x", "", ""), (2, 1, "", "", "", "")]
    tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.ends) for r in tree] == [(0, 2, []), (1, 2, [2]), (2, 1, []), (3, 1, [1])]
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
