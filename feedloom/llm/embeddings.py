"""Near-duplicate embeddings by random-hyperplane signs, exact cosines and connected components."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.frames import components, stored

#: Vectors compared with one another at a time, which bounds a task's memory.
BLOCK = 1024
#: Share of the pairs right at the threshold that no table may bring together.
MISSED = 1e-4


def table_shape(largest_label: int, threshold: float, per_bucket: int = 32) -> tuple[int, int]:
    """Signs per table and number of tables for ``largest_label`` vectors under one label.

    Buckets keep about ``per_bucket`` unrelated vectors at every size, and the
    tables are as many as bring together all but ``MISSED`` of the pairs at the threshold.
    """
    signs = min(24, max(6, math.ceil(math.log2(max(1, largest_label) / per_bucket))))
    same = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - same))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes with a digest; both null where a vector can't be compared."""
    for b in batches:
        raw, digests = [], []
        for x in b.column(2):
            values = x.as_py()
            usable = values and None not in values and b.column(1)[len(raw)].is_valid
            v = np.array(values, np.float64) if usable else np.zeros(0)
            usable = len(v) and np.isfinite(v).all() and v.any()
            raw.append(v.tobytes() if usable else None)
            digests.append(hashlib.sha256((v + 0.0).tobytes()).digest()[:16] if usable else None)
        yield pa.RecordBatch.from_arrays(
            [b.column(0), b.column(1), pa.array(raw, pa.binary()), pa.array(digests, pa.binary())],
            names=["id", "label", "vector", "digest"],
        )


def _unit(raw: list[bytes]) -> np.ndarray:
    m = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    m = m / np.abs(m).max(1, keepdims=True)
    return m / np.sqrt((m * m).sum(1, keepdims=True))


def _signer(signs: int, tables: int, seed: int):
    """A function over batches (id, label, weight, vector) that adds each vector's bucket in every table."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for b in batches:
            raw = b.column("vector").to_pylist()
            buckets = np.zeros((len(raw), tables), np.int32)
            sizes = np.array([len(x) // 8 for x in raw], np.int64)
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, signs * tables))
                own = np.flatnonzero(sizes == size)
                side = (_unit([raw[i] for i in own]) @ planes[size] > 0).reshape(len(own), tables, signs)
                buckets[own] = side @ (1 << np.arange(signs))
            keys = pa.ListArray.from_arrays(np.arange(0, len(raw) * tables + 1, tables, np.int32), buckets.ravel())
            yield pa.RecordBatch.from_arrays([*b.columns, keys], names=[*b.schema.names, "buckets"])

    return signed


def _groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal values in ``by``, each as one table; rows must come sorted."""
    left: pa.Table | None = None
    for b in batches:
        if not b.num_rows:
            continue
        t = pa.Table.from_batches([b])
        t = pa.concat_tables([left, t]).combine_chunks() if left is not None else t
        keys = [t.column(c).to_numpy() for c in by]
        ends = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        starts = [0, *ends.tolist()]
        for i, j in zip(starts, ends.tolist(), strict=False):
            yield t.slice(i, j - i)
        left = t.slice(starts[-1])
    if left is not None and left.num_rows:
        yield left


def _linker(threshold: float):
    """A function over rows sorted by cell that compares the vectors of each cell.

    A pair counts only in the first table that brings it together. Yields for
    each vector the number of links found and the smallest vector that it is
    joined to within the cell.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _groups(batches, ["label", "at", "bucket", "low", "high"]):
            n = cell.num_rows
            if n < 2:
                continue
            at, low, high = (cell.column(c)[0].as_py() for c in ("at", "low", "high"))
            ids, weights, blocks = (cell.column(c).to_numpy() for c in ("id", "weight", "block"))
            buckets = np.array(cell.column("buckets").to_pylist(), np.int32)
            raw = cell.column("vector").to_pylist()
            sizes = np.array([len(x) for x in raw])
            found, least = np.zeros(n, np.int64), np.arange(n)
            order = np.argsort(ids, kind="stable")
            pairs = []
            for size in np.unique(sizes):
                own = order[sizes[order] == size]
                unit = _unit([raw[i] for i in own])
                for i in range(0, len(own), 256):
                    a, b = np.nonzero(unit[i : i + 256] @ unit.T >= threshold)
                    a, b = own[a + i], own[b]
                    keep = a != b
                    if low != high:
                        keep &= blocks[a] != blocks[b]
                    a, b = a[keep], b[keep]
                    if at:
                        new = np.ones(len(a), bool)
                        for t in range(at):
                            new &= buckets[a, t] != buckets[b, t]
                        a, b = a[new], b[new]
                    np.add.at(found, a, weights[b])
                    pairs.append((a, b))
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            rank = np.empty(n, np.int64)
            rank[order] = np.arange(n)
            least = rank.copy()
            while len(a):
                before = least.copy()
                np.minimum.at(least, a, least[b])
                least = np.minimum(least, least[order[least]])
                if (least == before).all():
                    break
            hit = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(found[hit]), pa.array(ids[order[least[hit]]])], names=["id", "found", "to"]
            )

    return linked


def linked_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    seed: int = 7,
) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``threshold``.

    Returns ``key``, ``n_links`` (other rows linked directly), ``component`` (the
    smallest key reachable, itself included) and ``kept`` (whether that is the row
    itself) for every row. Vectors that are null, empty, zero or hold null or
    non-finite values, and rows without label, link with nothing; vectors of
    different lengths never link. Equal vectors are compared once and counted as
    often as they occur. A crowded bucket is cut into blocks that separate tasks
    compare pairwise, so it is neither capped nor gathered in one task.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    rows = stored(rows.mapInArrow(_vectors, "id long, label long, vector binary, digest binary"), "vectors")
    usable = rows.where("digest is not null and id is not null")
    classes = stored(
        usable.groupBy("label", "digest").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")
        ),
        "vector-classes",
    )
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, tables = table_shape(largest, threshold)
    named = classes.select("id", "label", "weight", "vector")
    signed = stored(
        named.mapInArrow(
            _signer(signs, tables, seed), "id long, label long, weight long, vector binary, buckets array<int>"
        ),
        "vector-signs",
    )
    placed = signed.select("*", F.posexplode("buckets").alias("at", "bucket"))
    crowd = signed.select("label", F.posexplode("buckets").alias("at", "bucket")).groupBy("label", "at", "bucket").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )
    crowd = crowd.where("blocks > 1")
    spread = placed.join(crowd, ["label", "at", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    spread = spread.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    cells = spread.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")).select(
        "id", "label", "weight", "vector", "buckets", "at", "bucket", "block",
        F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
    )
    cell = ["label", "at", "bucket", "low", "high"]
    found = stored(
        cells.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *cell)
        .sortWithinPartitions(*cell)
        .mapInArrow(_linker(threshold), "id long, found long, to long"),
        "vector-links",
    )
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("found").alias("found"))
    answer = stored(
        classes.select("id", "label", "digest", "weight")
        .join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "digest", (F.coalesce("found", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("root")),
        "vector-groups",
    )
    joined = rows.select("id", "label", "digest").join(answer, ["label", "digest"], "left")
    return joined.select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("component"),
        F.coalesce(F.col("root") == F.col("id"), F.lit(True)).alias("kept"),
    )
