"""Find benchmark passages in documents by Wu-Manber multi-pattern search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.frames import stored

#: Bytes of benchmark text that one search holds; a larger benchmark is searched in several passes.
ITEMS_AT_ONCE = 8_000_000
#: Bytes of normalised text searched at a time.
CHUNK = 1 << 20
#: Bytes that one cursor walks over.
LANE = 512
TABLE_BITS = 20

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_LOWER = bytes(range(256)).lower()
_PLAIN = bytes(c if c in _WORD else 32 for c in _LOWER)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and non-ASCII characters of a UTF-8 text."""
    return (text or b"").translate(_PLAIN).split()


class WuManber:
    """Search for many byte strings at once.

    A table tells for each block of bytes how far the search may move on when the
    block ends the current window. Where it may not, the block's hash picks the
    strings to compare directly. Many cursors walk over the text side by side.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.window = min(map(len, strings))
        self.block = 8 if self.window >= 16 else min(3, self.window)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.shift = np.full(1 << TABLE_BITS, self.window - self.block + 1, np.int64)
        self.buckets: dict[int, list[int]] = defaultdict(list)
        heads = np.frombuffer(b"".join(s[: self.window] for s in strings) + bytes(8), np.uint8)
        starts = np.arange(len(strings)) * self.window
        for at in range(self.window - self.block + 1):
            hashes = self._hash(self._loads(heads), starts + at)
            np.minimum.at(self.shift, hashes, self.window - self.block - at)
        for i, h in enumerate(hashes.tolist()):
            self.buckets[h].append(i)

    @staticmethod
    def _loads(data: np.ndarray) -> np.ndarray:
        """Every eight neighbouring bytes as one integer, without copying."""
        return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def _hash(self, loads: np.ndarray, at: np.ndarray) -> np.ndarray:
        return ((loads[at] & self.mask) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: bytes) -> list[tuple[int, int]]:
        """(position, number of the string) of every occurrence in ``text``."""
        last = len(text) - self.window
        if last < 0:
            return []
        loads = self._loads(np.frombuffer(text + bytes(8), np.uint8))
        at = np.arange(0, last + 1, LANE)
        end = np.minimum(at + LANE, last + 1)
        found = []
        while len(at):
            hashes = self._hash(loads, at + (self.window - self.block))
            shift = self.shift[hashes]
            for i in np.flatnonzero(shift == 0).tolist():
                start = int(at[i])
                for k in self.buckets.get(int(hashes[i]), ()):
                    if text.startswith(self.strings[k], start):
                        found.append((start, k))
            at = at + np.maximum(shift, 1)
            on = at < end
            at, end = at[on], end[on]
        return found


class Passages:
    """The word windows of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for name, text in items:
            w = words_of(text)
            for i in range(max(1, len(w) - window + 1) if w else 0):
                owners[b" " + b" ".join(w[i : i + window]) + b" "].add(name)
        # strings of like length go together, as the shortest one bounds how far a search can move on
        by_length = defaultdict(list)
        for s in owners:
            by_length[len(s).bit_length() if len(s) < 32 else 6].append(s)
        self.searches = [WuManber(strings) for _, strings in sorted(by_length.items())]
        self.owners = {s: sorted(x for x in names if x is not None) for s, names in owners.items()}

    def find(self, texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text its number of words, the merged word ranges inside any passage and the items they come from."""
        words = [words_of(t) for t in texts]
        plain = [b" " + b" ".join(w) + b" " for w in words]
        starts = np.cumsum([0, *(len(p) + 1 for p in plain)])
        joined = b"\0".join(plain)
        hits = defaultdict(list)
        for search in self.searches:
            for at, k in search.find(joined):
                doc = int(np.searchsorted(starts, at, "right")) - 1
                hits[doc].append((at - int(starts[doc]), search.strings[k]))
        out = []
        for i, w in enumerate(words):
            ranges: list[tuple[int, int]] = []
            names: set[str] = set()
            if i in hits:
                spaces = np.flatnonzero(np.frombuffer(plain[i], np.uint8) == 32)
                for at, s in sorted(hits[i]):
                    first = int(np.searchsorted(spaces, at))
                    end = first + s.count(b" ") - 1
                    names.update(self.owners[s])
                    if ranges and first <= ranges[-1][1]:
                        ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
                    else:
                        ranges.append((first, end))
            out.append((len(w), ranges, sorted(names)))
        return out


def _chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or b"") + 3
        if size >= CHUNK:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _joined(ranges: list[dict]) -> list[dict]:
    """The union of word ranges."""
    out: list[dict] = []
    for first, end in sorted((x["first"], x["end"]) for x in ranges):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"first": first, "end": end})
    return out


_FOUND = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _parts(items: DataFrame, item_key: str, item_text: str) -> tuple[DataFrame, int]:
    """The items' names and texts, and in how many parts their size asks to search for them."""
    raw = items.select(F.col(item_key).cast("string").alias("name"), F.col(item_text).cast("binary").alias("text"))
    size = raw.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return raw, max(1, -(-size // ITEMS_AT_ONCE))


def _passages(raw: DataFrame, parts: int, part: int, window: int) -> Broadcast:
    """One part of the items' passages."""
    rows = raw.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
    passages = Passages([(r[0], bytes(r[1]) if r[1] is not None else None) for r in rows], window)
    return raw.sparkSession.sparkContext.broadcast(passages)


def without_leaks(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents that hold no run of ``window`` words of an item; one with a null text stays.

    Only one part of a large benchmark is in memory at a time.
    """

    def hit(passages: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def found(texts: pd.Series) -> pd.Series:
            own = texts.tolist()
            return pd.Series([bool(r[1]) for i, j in _chunks(own) for r in passages.value.find(own[i:j])], dtype=bool)

        return found(F.col(text).cast("binary"))

    raw, parts = _parts(items, item_key, item_text)
    if parts == 1:
        return docs.where(~hit(_passages(raw, 1, 0, window)))
    rows = stored(docs.withColumn("_at", F.monotonically_increasing_id()), "searched")
    leaks = []
    for k in range(parts):
        passages = _passages(raw, parts, k, window)
        leaks.append(stored(rows.where(hit(passages)).select("_at"), "leaks"))
        passages.destroy()
    return rows.join(reduce(DataFrame.unionByName, leaks), "_at", "left_anti").drop("_at")


def _marked(rows: DataFrame, passages: Broadcast) -> DataFrame:
    """``key``, ``n_words``, ``hits`` and ``items`` of each row (``key``, ``text``) for one part of the items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).to_pylist()
            for i, j in _chunks(texts):
                found = passages.value.find(texts[i:j])
                hits = [[{"first": first, "end": end} for first, end in r[1]] for r in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column(0).slice(i, j - i),
                        pa.array([r[0] for r in found], pa.int64()),
                        pa.array(hits, _FOUND),
                        pa.array([r[2] for r in found], pa.list_(pa.string())),
                    ],
                    names=["key", "n_words", "hits", "items"],
                )

    return rows.mapInArrow(search, _marks(rows))


def _marks(rows: DataFrame) -> str:
    kind = rows.schema["key"].dataType.simpleString()
    return f"key {kind}, n_words long, hits array<struct<first:long,end:long>>, items array<string>"


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Mark the words of each document that lie in any run of ``window`` words shared with an item.

    An item of fewer words is searched for as a whole. Returns ``key``,
    ``n_words``, ``hits`` (word ranges, end exclusive) and ``items`` (ids as
    sorted strings) for every row. A null or wordless text has no words and no
    hits; so has an empty benchmark. Items without id are searched for but not named.
    Only one part of a large benchmark is in memory at a time; what it finds is stored.
    """
    raw, parts = _parts(items, item_key, item_text)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    if parts == 1:
        return _marked(rows, _passages(raw, 1, 0, window)).withColumnRenamed("key", key)
    numbered = F.struct(F.monotonically_increasing_id().alias("at"), "key").alias("key")
    rows = stored(rows.select(numbered, "text"), "searched")
    found = []
    for k in range(parts):
        passages = _passages(raw, parts, k, window)
        marked = _marked(rows, passages)
        found.append(stored(marked.where(F.size("hits") > 0) if k else marked, "benchmark-hits"))
        passages.destroy()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hits = pa.array([_joined(x) for x in b.column(2).to_pylist()], _FOUND)
            names = pa.array([sorted({*x}) for x in b.column(3).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), hits, names], names=["key", "n_words", "hits", "items"])

    every = reduce(DataFrame.unionByName, found).groupBy("key").agg(
        F.max("n_words").alias("n_words"), *(F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items"))
    )
    return every.mapInArrow(merged, _marks(every)).select(F.col("key.key").alias(key), "n_words", "hits", "items")
