"""Stable shards by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.frames import numbered


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key: a key only ever moves into an appended shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keys = keys.astype(np.uint64, copy=True)
    shard = np.full(len(keys), -1, np.int64)
    ahead = np.zeros(len(keys), np.int64)
    while (moving := np.flatnonzero(ahead < shards)).size:
        shard[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[moving] = ((shard[moving] + 1) * step).astype(np.int64)
    return shard.astype(np.int32)


def shard_of(key, shards: int):
    """Column with the shard of ``key`` (any type; null is a key like any other)."""

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards))

    return place(F.xxhash64(key))


def sharded(docs: DataFrame, key: str, shards: int, text: str = "text", overhead: int = 8) -> DataFrame:
    """Place each row of ``docs`` in one of ``shards`` shards and give it a slot there.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus ``overhead``; null
    text has none), ``text_crc32``, ``shard``, ``slot`` (0, 1, ... without gaps
    in each shard) and ``grown_shard`` (its shard with one shard more). Rows
    with equal keys share a shard; an empty table gives an empty result.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.col(key),
        (F.octet_length(raw).cast("long") + overhead).alias("size"),
        F.crc32(raw).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    return numbered(placed, "shard", "slot", "shards").select(key, "size", "text_crc32", "shard", "slot", "grown_shard")
