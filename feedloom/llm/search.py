"""Exact top-k search by inner product in three phases with a uniform threshold.

A vector's components are dealt out to a few lists, each of which gives a part of
every score. First, the leaders of each list are gathered with their whole scores;
the k-th best of them is a score that the answer can't fall below. Then each task
learns this cutoff: a vector can reach it only if one of its parts reaches the
cutoff divided by the number of lists, so only such entries are collected. Last,
their remaining parts are added, which settles the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.frames import numbered, stored

#: Parts that each score is the sum of.
LISTS = 2
#: Bytes of query vectors that every task holds at a time; more queries take more passes.
QUERY_BYTES = 32 << 20
#: Queries scored against a batch of vectors at a time, which bounds a task's memory.
QUERIES = 256


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: the components times ``scale``, rounded down, as bytes of doubles.

    Rows without id and vectors that are null, empty or hold null or non-finite
    components are left out. Of rows with one id, one stays.
    """

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            column = b.column(1)
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            flat = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            with np.errstate(all="ignore"):
                whole = np.floor(flat * scale) + 0.0  # no negative zero, so equal vectors have equal bytes
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(whole))])
            usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
            raw = [whole[e - n : e].tobytes() if u else None for e, n, u in zip(ends, sizes, usable, strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(raw, pa.binary())], names=["id", "vector"])

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    rows = rows.mapInArrow(rounded, "id long, vector binary").where("vector is not null")
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _by_length(raw: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of equal length as one matrix: the length in bytes, their positions and the matrix."""
    sizes = np.array([len(x) for x in raw])
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield int(size), own, np.frombuffer(b"".join([raw[i] for i in own]), np.float64).reshape(len(own), -1)


def _scores(queries: np.ndarray, rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The parts of all scores and their sums, in the shortest floating-point type that holds them exactly."""
    largest = LISTS * np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.longdouble
    q, r = queries.astype(kind), rows.astype(kind)
    parts = [q[:, i::LISTS] @ r[:, i::LISTS].T for i in range(LISTS)]
    return parts, sum(parts[1:], parts[0])


def _long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2.0**63) + 1024, 2.0**63 - 1024).astype(np.int64)


def _leaders(asked, k: int):
    """First phase: from each list, the whole scores of the ``k`` entries that lead it in this task."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: np.full((LISTS, len(ids), k), -np.inf, np.longdouble) for size, (ids, _, _) in asked.value.items()}
        for b in batches:
            for size, _, rows in _by_length(b.column("vector").to_pylist()):
                if size not in best:
                    continue
                for i in range(0, best[size].shape[1], QUERIES):
                    parts, total = _scores(asked.value[size][1][i : i + QUERIES], rows)
                    for held, part in zip(best[size], parts, strict=True):
                        if len(rows) > k:
                            lead = np.argpartition(part, -k, axis=1)[:, -k:]
                            scores = np.take_along_axis(total, lead, 1)
                        else:
                            scores = total
                        merged = np.concatenate([held[i : i + QUERIES], scores], axis=1)
                        held[i : i + QUERIES] = np.partition(merged, -k, axis=1)[:, -k:]
        for size, held in best.items():
            at, query, slot = np.nonzero(held > -np.inf)
            names = ["query", "list", "score"]
            columns = [asked.value[size][0][query], at.astype(np.int32), _long(held[at, query, slot])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return gathered


def _first(entries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best entries of each query; ties go to the smaller id."""
    query, score, low = (entries.column(c).to_numpy() for c in ("query", "score", "low"))
    order = np.lexsort((low, -score, query))
    query = query[order]
    return entries.take(order[np.arange(len(order)) - np.searchsorted(query, query) < k])


def _sufficient(asked, k: int):
    """Second and third phase: entries with a part at the uniform threshold whose whole score reaches the cutoff."""

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            found = [] if held is None else [held]
            for size, own, rows in _by_length(b.column("vector").to_pylist()):
                if size not in asked.value:
                    continue
                ids, queries, cutoffs = asked.value[size]
                for i in range(0, len(ids), QUERIES):
                    parts, total = _scores(queries[i : i + QUERIES], rows)
                    # rounded down, so that no entry at the cutoff is missed
                    cutoff = np.nextafter(cutoffs[i : i + QUERIES, None].astype(total.dtype), total.dtype.type(-np.inf))
                    query, row = np.nonzero(np.any([p * LISTS >= cutoff for p in parts], axis=0))
                    reach = total[query, row] >= cutoff[query, 0]
                    query, row = query[reach], row[reach]
                    members = b.column("ids").take(pa.array(own[row]))
                    columns = [ids[i + query], _long(total[query, row]), pc.list_element(members, 0), members]
                    found.append(pa.table(columns, names=["query", "score", "low", "ids"]))
            if found:
                held = _first(pa.concat_tables(found).combine_chunks(), k)
        if held is not None:
            yield from held.to_batches()

    return collected


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024
) -> DataFrame:
    """The ``k`` rows with the highest inner products for every row where ``is_query`` (a rule on ``key``) holds.

    Scores are inner products of the components times ``scale``, rounded down, and
    exact; those that a long can't hold become the nearest that it can. Returns
    ``query_id``, ``rank`` (from 1), ``key`` and ``score``. A query's own row is no
    answer to it, ties go to the smaller key, and a query with fewer than ``k``
    candidates gets them all. Rows without key and vectors that are null, empty or
    hold null or non-finite components take no part; vectors of different lengths
    aren't compared; of rows with one key, one counts.

    Equal vectors are scored once, with the smallest keys that can be in an answer.
    The queries are dealt out in groups of bounded size, each sent to all tasks for
    one search through the table.
    """
    spark = vectors.sparkSession
    held = k + 1  # a query's own row is among its best
    rows = stored(whole_vectors(vectors, key, vector, scale), "search-rows")
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    table = rows.withColumn("rank", rank).where(F.col("rank") <= held).groupBy("vector")
    table = table.agg(F.array_sort(F.collect_list("id")).alias("ids"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = stored(table.repartition(tasks, "vector"), "search-table")
    queries = rows.withColumnRenamed("id", key).where(is_query).withColumnRenamed(key, "query_id")
    asked = queries.groupBy("vector").agg(F.min("query_id").alias("query"))
    asked = stored(numbered(asked.withColumn("all", F.lit(0)), "all", "number", "search-queries"), "search-queries")
    count, longest = asked.agg(F.count(F.lit(1)), F.max(F.octet_length("vector"))).first()

    found = spark.createDataFrame([], "query long, score long, low long, ids array<long>")
    together = max(1, QUERY_BYTES // (longest or 1))
    for start in range(0, count, together):
        group = asked.where(F.col("number").between(start, start + together - 1)).select("query", "vector").toArrow()
        ids = group.column("query").to_numpy()
        by_length = {n: (ids[own], m, np.full(len(own), -np.inf)) for n, own, m in _by_length(group.column("vector").to_pylist())}
        sent = spark.sparkContext.broadcast(by_length)
        lists = table.select("vector").mapInArrow(_leaders(sent, held), "query long, list int, score long")
        place = F.row_number().over(Window.partitionBy("query", "list").orderBy(F.desc("score")))
        last = lists.withColumn("place", place).where(F.col("place") == held)
        cutoffs = {r.query: r.cutoff for r in last.groupBy("query").agg(F.max("score").alias("cutoff")).toLocalIterator()}
        sent.destroy()
        by_length = {
            n: (own, m, np.array([cutoffs.get(q, -np.inf) for q in own.tolist()], np.longdouble))
            for n, (own, m, _) in by_length.items()
        }
        sent = spark.sparkContext.broadcast(by_length)
        entries = stored(table.mapInArrow(_sufficient(sent, held), found.schema), "search-entries")
        sent.destroy()
        found = found.unionByName(entries)

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "low"))
    best = found.withColumn("place", place).where(F.col("place") <= held)
    one = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("below"), i.alias("id")))
    answers = best.groupBy("query").agg(F.array_sort(F.flatten(F.collect_list(one))).alias("answers"))
    answers = asked.join(answers, "query").select("vector", "answers")
    others = F.slice(F.filter("answers", lambda a: a["id"] != F.col("query_id")), 1, k)
    ranked = queries.join(answers, "vector").select("query_id", F.posexplode(others).alias("at", "answer"))
    return ranked.select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("answer.id").alias(key), (-F.col("answer.below")).alias("score")
    )
