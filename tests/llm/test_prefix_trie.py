"""Tries of made-up conversations against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from keyframes.llm.prefix_trie import build_prefix_trie, roll_up

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    nodes, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    found, leaves, saved = {}, {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        own = nodes[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(own) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        counts = (len(own), len(children[node]), leaves[node], saved[node])
        found[min(own), len(node)] = (parent, *counts, hashlib.sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("largest", [3, 5000])
def test_trie_equals_a_plain_one(spark, largest):
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "bot"]), draw.choice(["", "a", "é", "long " * 9]))
    conversations = {c: [turn() for _ in range(draw.randint(1, 5))] for c in range(-5, 60)}
    # A third of all share one text of many turns, and some break off on the way.
    shared = [("user", f"made-up turn {i}") for i in range(40)]
    conversations |= {100 + c: shared[: 40 if c % 4 else c + 1] for c in range(25)}
    rows = [(c, i or None, r, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", "x")]
    draw.shuffle(rows)
    conversations |= {999: []}
    members = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = build_prefix_trie(spark.createDataFrame(rows, SCHEMA), members, largest=largest).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_trie(conversations)


def test_no_conversations(spark):
    assert build_prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_over_random_trees_and_chains():
    draw = random.Random(8)
    for size in (1, 2, 7, 300):
        for nearest in (1, 3, size):
            parents = [-1 if not i or draw.random() < 0.02 else max(0, i - draw.randint(1, nearest)) for i in range(size)]
            depth = [0] * size
            for i, p in enumerate(parents):
                depth[i] = depth[p] + 1 if p >= 0 else 0
            order = sorted(range(size), key=lambda i: depth[i])
            place = {node: i for i, node in enumerate(order)}
            parents = [place[parents[node]] if parents[node] >= 0 else -1 for node in order]
            values = [draw.randint(0, 9) for _ in parents]
            want = list(values)
            for node in reversed(range(size)):
                if parents[node] >= 0:
                    want[parents[node]] += want[node]
            assert roll_up(parents, [values]) == [want]
