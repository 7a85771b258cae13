"""The chained corpus stages over the stored tables, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from feedloom.llm import simhash
from feedloom.llm.frames import stored
from feedloom.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages(spark, request, folder):
    data = request.getfixturevalue(folder)
    docs = read_table(spark, data, "documents")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data), name)
        assert docs.columns == columns
        assert 0.7 * n < (left := docs.count()) <= n, name
        n = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert pieces.where("start = 0").count() == n


def documents(spark, rows):
    """Made-up documents with the columns of the stored ones and one that clashes with a name used inside."""
    rows = [(i, t, "en", "web", len(t or ""), f"kept {i}") for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, _row string").repartition(3)


def prose(seed, words=120):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(words))


def test_the_smallest_id_of_near_copies_stays(spark, small_dir):
    rows = [(90 - i, prose(i // 3) + (" x" if i % 3 == 1 else "")) for i in range(30)] + [(None, prose(0)), (500, None), (400, ""), (7, prose(99)), (7, prose(98))]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), small_dir).collect()
    prints = {}
    for i, t in rows:
        prints.setdefault(simhash.fingerprint(t and t.encode()), []).append(i)
    assert all(r._row == f"kept {r.doc_id}" for r in kept)
    ids = sorted(r.doc_id for r in kept)
    assert 400 in ids and 500 not in ids and ids.count(7) == 2 and None not in ids
    assert {min(i for i in own if i is not None) for own in prints.values() if len(own) > 1} <= set(ids)


def test_contaminated_and_repeated_texts(spark, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 200").first().text
    shared = prose(5, 60)
    docs = documents(spark, [(1, prose(1)), (2, f"{prose(2)} {item} {prose(3)}"), (3, f"{prose(4)} {shared}"), (4, f"{shared} {prose(6)}"), (5, None)])
    clean = corpus_pipeline.drop_contaminated(spark, docs, small_dir)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 3, 4, 5]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, small_dir).collect()}
    assert cut[3].text.endswith(shared) and shared not in cut[4].text and cut[4].text.endswith(prose(6)) and cut[1].text == prose(1)
    assert all(r.n_chars == len(r.text) for r in cut.values()) and cut[5].text == ""


def test_low_quality_goes_and_good_documents_stay(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    kept = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, docs, data_dir).select("doc_id").collect()}
    marks = [(r.quality, r.doc_id in kept) for r in docs.join(labels, "doc_id").where("quality is not null").select("doc_id", "quality").collect()]
    good, bad = ([k for q, k in marks if q == x] for x in (1, 0))
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.1 * len(bad)
