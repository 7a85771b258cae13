"""Exact search against all scores worked out one by one."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm import search

SCHEMA = "vec_id long, embedding array<float>, label int, score string, ids string"


def brute_force(rows, k, every):
    whole = {}
    for i, v, *_ in rows:
        if i is not None and v and None not in v and np.isfinite(v).all():
            whole[i] = [int(np.floor(1024 * float(np.float32(x)))) for x in v]
    found = set()
    for q, v in whole.items():
        if q % every:
            continue
        scores = [(-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in whole.items() if i != q and len(w) == len(v)]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def found(spark, rows, k=4, every=5):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in search.top_scores(df, F.col("vec_id") % every == 0, k).collect())


def test_equals_all_scores(spark):
    r = random.Random(5)
    rows = [(i, [r.gauss(0, 1) for _ in range(6)], i % 3, "x", "y") for i in range(300)]
    rows += [(i, rows[7][1], 1, "x", "y") for i in range(300, 420)]  # many equal vectors
    odd = [None, [], [None] * 6, [float("nan")] + [1.0] * 5, [0.0] * 6, [-0.0] * 6, [1.0, 2.0], [9e6] * 6, [-9e6] * 6]
    rows += [(i, v, None, None, None) for i, v in enumerate(odd * 2, 420)]
    rows += [(None, [1.0] * 6, 1, "x", "y"), rows[0], rows[0]]
    assert found(spark, rows) == sorted(brute_force(rows, 4, 5))


def test_few_or_no_candidates(spark):
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0], 1, "", "")]) == []
    assert found(spark, [(0, [1.0], 1, "", ""), (5, [2.0], 1, "", "")]) == [(0, 1, 5, 2 << 20), (5, 1, 0, 2 << 20)]


def test_queries_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 100)
    r = random.Random(6)
    rows = [(i, [r.gauss(0, 1) for _ in range(4)], 1, "x", "y") for i in range(60)]
    assert found(spark, rows) == sorted(brute_force(rows, 4, 5))
