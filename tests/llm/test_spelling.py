"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from feedloom.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    links = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in links.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, n, len(links[w]), form[w], form[w] and counts[form[w]], root))
    return out


def found(words):
    rows = spelling.spelling_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_equals_all_pairs(spark):
    r = random.Random(2)
    words = {"".join(r.choices("abé", k=r.randint(1, 8))) for _ in range(900)}
    words |= {"z" * 3000, "z" * 2999, "z" * 2998 + "y", "ÿ" * 40}
    counts = {w: int(3 * 1.6 ** r.randint(0, 12)) for w in words}
    assert found(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)) == brute_force(counts)


def test_crowded_blocks_are_split(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 8)
    counts = {f"{a}{b}prefixandsuffix": i + 3 for i, (a, b) in enumerate((a, b) for a in "abcdefgh" for b in "abcdefgh")}
    assert found(spark.createDataFrame(list(counts.items()), "word string, n long")) == brute_force(counts)


def test_words_of_texts(spark):
    texts = [None, "", "12 ... 日本語", "Éclair éclair ECLAIR eclair-eclair", "abcd abcde ABCDE abcdE×y", "straße ﬁnes finest finest FINEST" * 2]
    df = spark.createDataFrame([(t, 1, "a") for t in texts * 2], "text string, n int, word string")
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    runs = [w.translate(lower) for t in texts * 2 if t for w in re.findall("[A-Za-zÀ-ÿ]+", t)]
    want = {w: n for w, n in Counter(runs).items() if n >= 3 and len(w) >= 5}
    assert {tuple(r) for r in spelling.word_counts(df).collect()} == set(want.items())
    assert spelling.spelling_variants(spelling.word_counts(df.limit(0))).count() == 0
