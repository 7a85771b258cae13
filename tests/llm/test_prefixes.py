"""The tree of shared beginnings against one built turn by turn. All conversations here are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedloom.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, saved int"


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return {
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def table(spark, conversations):
    rows = [(c, i or None, r, t, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("band", [2, 4096])
def test_equals_a_plain_tree(spark, band):
    r = random.Random(4)
    said = [("user", "hi"), ("user", ""), ("", "user"), ("assistant", "é日" * 9), ("assistant", "yes")]
    conversations = {c: tuple(r.choices(said, k=r.randint(1, 5))) for c in range(-20, 300)}
    conversations |= {c: conversations[3] for c in range(300, 1000)}  # a large group of copies
    conversations |= {1000 + i: (said[0],) * n for i, n in enumerate((30, 31, 47))}  # long ones
    conversations |= {2000: (), 2001: ()}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = prefixes.prefix_tree(table(spark, conversations), ids, band=band).collect()
    assert len(rows) == len(brute_force(conversations))
    assert {tuple(r) for r in rows} == brute_force(conversations)


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, None, None, "a", "", 0), (1, 5, "b", None, "", 0), (1, 5, "b", None, "", 0), (None, 1, "c", "d", "", 0)]
    got = {tuple(r) for r in prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force({1: (("", "a"), ("b", ""), ("b", ""))})
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_node_table_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**62), 2**62, (2, 5000))
    a[:50] = 7
    table = prefixes.NodeTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(5000))
    assert (table.slots(a + 1, b) == -1).all()
