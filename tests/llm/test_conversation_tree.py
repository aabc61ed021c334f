"""The tree of shared beginnings against a plain tree in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feedwright.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, mark string, depth int"  # the last two clash with inner names


def plain_tree(chats):
    """Every node's row by looking at all conversations that start with it."""
    members = defaultdict(list)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        rows[node] = (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
            sum(rows[x][5] for x in below[node]) or 1, own + sum(rows[x][6] for x in below[node]), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


def made_up_chats(count, seed):
    draw = random.Random(seed)
    say = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "ja", "é", "hello there"]))
    return {draw.randrange(10**6): tuple(say() for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))) for _ in range(count)}


@pytest.mark.parametrize("bits", [6, 26])
def test_nodes_are_those_of_a_plain_tree(spark, bits):
    # Six bits leave many places of the table shared, so the exact grouping has to sort that out.
    common = (("user", "Hi"), ("assistant", "Hello! " * 2000))
    chats = made_up_chats(150, 3) | {-5: common, 7_000_000: common, 7_000_001: (*common, ("user", "x"))}
    rows = [(c, list(t), "m", 1) for c, t in chats.items()]
    rows += [rows[0], (None, [("user", "no id")], "m", 1)]
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), bits)
    assert sorted((tuple(r) for r in tree.collect()), key=str) == plain_tree(chats)


def test_missing_parts_are_empty(spark):
    rows = [(1, [(None, "a")], "m", 1), (2, [("", "a"), ("user", None)], "m", 1), (3, None, "m", 1), (4, [], "m", 1)]
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA))
    want = plain_tree({1: (("", "a"),), 2: (("", "a"), ("user", "")), 3: (), 4: ()})
    assert sorted((tuple(r) for r in tree.collect()), key=str) == want


def test_one_conversation_and_none(spark):
    one = conversation_tree(spark.createDataFrame([(1, [("user", "a"), ("assistant", "b")], "m", 1)], SCHEMA))
    assert sorted((tuple(r) for r in one.collect()), key=str) == plain_tree({1: (("user", "a"), ("assistant", "b"))})
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
