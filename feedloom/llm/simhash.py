"""Near-duplicate documents by SimHash fingerprints, found through a table for each segment of them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.frames import components, stored

BITS = 64
SEED = 42
#: Shingles whose bits are added up at a time, which bounds the memory of a long text.
BLOCK = 1 << 16
#: Fingerprints with one segment value that are compared pair by pair.
CROWD = 16


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if set in over half of the XXH64 values of its word shingles.

    A-Z count as a-z, only ASCII white space parts words, and repeated shingles
    count each time. A text of fewer words is one shingle; one without words has
    fingerprint zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[i : i + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``key`` and ``simhash`` (64 bits as a signed long) of each row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in b.column(1)), np.int64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints)], names=["key", "simhash"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"key {kind}, simhash long").withColumnRenamed("key", key)


def crowded_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints in column ``simhash`` at most two bits apart, however many are alike.

    Two fingerprints two bits apart have a neighbour in common, one bit from each. All
    that share a neighbour are at most two bits apart, and there are at most 65 of them,
    so linking them to the smallest one joins the same sets as all pairs would.
    """
    flips = F.array(F.lit(0), *[F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)])
    entries = prints.select("simhash", F.explode(flips).alias("flip"))
    table = entries.select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("entry"))
    nearest = table.withColumn("other", F.min("simhash").over(Window.partitionBy("entry")))
    return nearest.where(F.col("other") < F.col("simhash")).select(F.col("simhash").alias("a"), F.col("other").alias("b")).distinct()


def near_links(prints: DataFrame, max_distance: int = 2, segments: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints in column ``simhash`` at most ``max_distance`` (0 or 2) bits apart.

    There is one table for each segment of the fingerprints, keyed by the segment's
    value. Of two fingerprints so near, some segment differs by at most the distance
    divided by the number of segments. So each fingerprint looks up the members of that
    small Hamming ball around each of its segments, and the complete distance to what
    it finds is checked. Values that more than ``CROWD`` fingerprints share, as in large
    groups of near copies, are left to :func:`crowded_links` together with all that look
    them up, so that no key of a table is asked for by more than a few hundred.
    """
    if max_distance not in (0, 2) or not 2 <= segments <= 8:
        raise ValueError("max_distance must be 0 or 2, and segments 2 to 8")
    own = prints.select("simhash").distinct()
    if not max_distance:
        return own.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    width = -(-BITS // segments)
    ball = [0, *(1 << i for i in range(width))] if max_distance >= segments else [0]
    keys = [F.shiftrightunsigned("simhash", s * width).bitwiseAND((1 << width) - 1) + (s << width) for s in range(segments)]
    held = own.select("simhash", F.explode(F.array(*keys)).alias("key"))
    crowds = stored(held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("key"), "simhash-crowds")
    asked = held.join(crowds, "key", "left_anti").select("simhash", "key", F.explode(F.array(*map(F.lit, ball))).alias("flip"))
    asked = asked.select("simhash", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), (F.col("flip") == 0).alias("own"))
    there = F.collect_list(F.when(F.col("own"), F.col("simhash"))).over(Window.partitionBy("key"))
    near = F.filter("there", lambda x: (x < F.col("simhash")) & (F.bit_count(x.bitwiseXOR(F.col("simhash"))) <= max_distance))
    # a link is found from the larger fingerprint, which looks up the smaller one
    links = asked.withColumn("there", there).select(F.col("simhash").alias("a"), F.explode(near).alias("b"))
    crowded = held.join(crowds, "key", "left_semi").select("simhash").unionByName(asked.join(crowds, "key", "left_semi").select("simhash"))
    return links.unionByName(crowded_links(crowded.distinct())).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_distance`` bits apart.

    Returns ``key``, ``simhash`` and ``component`` (the smallest key reachable,
    itself included) for every row. Equal texts share a fingerprint and are
    compared once. Null and empty texts have fingerprint zero and are linked like
    any other; rows whose key is null take the component of their group.
    """
    prints = stored(fingerprints(docs, key, text, words), "simhash")
    groups = components(near_links(prints, max_distance))
    lowest = prints.groupBy("simhash").agg(F.min(key).alias("lowest"))
    grouped = lowest.join(groups, lowest["simhash"] == groups["node"], "left").select(
        "simhash", "lowest", F.coalesce("component", "simhash").alias("root")
    )
    roots = grouped.groupBy("root").agg(F.min("lowest").alias("component"))
    found = stored(grouped.join(roots, "root").select("simhash", "component"), "simhash-groups")
    return prints.join(found, "simhash").select(key, "simhash", "component")
