"""Remove passages that repeat across documents, found in enhanced suffix arrays.

Any two equal strings of the least length hold the same anchor: a short gram whose
hash is smallest among its neighbours. So only the text around anchors that more
than one document has can repeat. Those fragments are dealt out by anchor; each
task sorts the suffixes of its fragments, scans the common-prefix intervals with a
stack and keeps the intervals whose strings don't all follow the same byte: the
maximal repeats, with all their occurrences.

Documents travel in blocks of a few megabytes and what is found in them as packed
arrays, so Spark moves few rows; all parts are bounded by the block size or by the
number of buckets, which follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of an anchor's gram.
GRAM = 24
#: Bytes of text in a block, and in the arrays that are worked on at a time.
BLOCK_BYTES = 4 << 20
STEP_BYTES = 1 << 18
#: Suffixes that are sorted at a time, unless one anchor has more.
SUFFIXES = 200_000
#: Strings in each piece of a fragment whose anchor is crowded.
PIECE = 7
#: The rank of a document without id: after all others.
LAST = np.iinfo(np.int64).max


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    return h


def _gram_hash(words: list[np.ndarray]) -> np.ndarray:
    h = words[0].copy()
    for w in words[1:]:
        h = _mixed(h)
        h += w
    return _mixed(h)


def _sliding(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = op(x[:-size], x[size:])
        size *= 2
    return op(x[: len(x) - width + size], x[width - size :]) if size < width else x


def anchors(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of the anchors in documents that end at ``ends``.

    Every string of ``length`` bytes within a document holds an anchor, chosen by its bytes alone.
    """
    found, hashes, start = [], [], 0
    cuts = np.unique(np.searchsorted(ends, np.arange(STEP_BYTES, len(text) + STEP_BYTES, STEP_BYTES)).clip(max=len(ends) - 1))
    for cut in cuts.tolist():
        stop = int(ends[cut])
        if stop - start >= length:
            part = text[start:stop]
            loads = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part), strides=(1,))
            n = len(part) - GRAM + 1
            h = _gram_hash([loads[at : at + n] for at in range(0, GRAM, 8)])
            inner = ends[(ends > start) & (ends < stop)] - start
            across = (inner[:, None] - np.arange(1, GRAM)).ravel()
            h[across[(across >= 0) & (across < len(h))]] = np.uint64(2**64 - 1)
            width = length - GRAM + 1
            least = _sliding(np.minimum, h, width)
            edge = np.zeros(width - 1, np.uint64)
            chosen = np.flatnonzero((_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == h) & (h != np.uint64(2**64 - 1)))
            found.append(chosen + start)
            hashes.append(h[chosen])
        start = stop
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(found), np.concatenate(hashes)


def _intervals(depth: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Stack scan: (common length, first, last) of every common-prefix interval at least ``least`` deep.

    ``depth[i]`` is the common prefix of suffixes i and i + 1.
    """
    out, stack = [], []
    for i, d in enumerate([*depth.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > d:
            deep, first = stack.pop()
            out.append((deep, first, i))
        if d >= least and (not stack or stack[-1][0] < d):
            stack.append((d, first))
    return out


def maximal_repeats(
    fragments: np.ndarray, lo: np.ndarray, hi: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal strings of at least ``length`` bytes that several of the distinct ``fragments`` share.

    A fragment's text lies at bytes ``lo`` to ``hi`` of its row. Returns the repeat
    group, fragment, start and end of every occurrence. What precedes a fragment is
    unknown and counts as different.
    """
    width = fragments.shape[1]
    per = hi - lo - length + 1
    owner = np.repeat(np.arange(len(fragments)), per)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per) + lo[owner]
    padded = np.concatenate([fragments, np.zeros_like(fragments)], 1).ravel()
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[owner * (2 * width) + start]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, owner, start = suffixes[order], owner[order], start[order]
    size = hi[owner] - start
    differs = suffixes[1:] != suffixes[:-1]
    depth = np.where(differs.any(1), differs.argmax(1), width)
    depth = np.minimum(depth, np.minimum(size[1:], size[:-1]))
    before = np.where(start > lo[owner], fragments[owner, start - 1].astype(np.int64), -1 - np.arange(len(owner)))
    # runs of suffixes with a long common prefix; one in which all follow the same byte holds no maximal repeat
    joined = np.concatenate([[False], depth >= length, [False]])
    first, last = np.flatnonzero(~joined[:-1] & joined[1:]), np.flatnonzero(joined[:-1] & ~joined[1:])
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    diverse = changes[last] > changes[first]
    first, last = first[diverse], last[diverse]
    two = last == first + 1
    pair = first[two]
    groups = [np.repeat(np.arange(len(pair)), 2)]
    members = [np.stack([pair, pair + 1], 1).ravel()]
    depths = [np.repeat(depth[pair], 2)]
    n = len(pair)
    for i, j in zip(first[~two].tolist(), last[~two].tolist(), strict=True):
        for deep, a, b in _intervals(depth[i:j], length):
            a, b = a + i, b + i
            if changes[b] > changes[a]:
                members.append(np.arange(a, b + 1))
                depths.append(np.full(b - a + 1, deep))
                groups.append(np.full(b - a + 1, n))
                n += 1
    at = np.concatenate(members)
    return np.concatenate(groups), owner[at], start[at], start[at] + np.concatenate(depths)


def _ipc(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in blocks of about ``BLOCK_BYTES`` of text (the last column), numbered across the tasks."""
    number = TaskContext.get().partitionId() << 32
    for b in batches:
        sizes = np.cumsum([len(t) if t is not None else 0 for t in b.column(b.num_columns - 1).to_pylist()])
        start = 0
        while start < b.num_rows:
            done = int(sizes[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, "right")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([_ipc(b.slice(start, stop - start))], pa.binary())], names=["block", "rows"]
            )
            number += 1
            start = stop


def _opened(rows: bytes) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """A block's rows, its joined text, where each document ends and the rank of each document."""
    batch = pa.ipc.open_stream(rows).read_next_batch()
    texts = [t or b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
    ranks = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False).astype(np.int64)
    return batch, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), ranks


def _odd_surroundings(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A bit of the hash of the text around each anchor: where surroundings differ between blocks, so does this."""
    side = length - GRAM
    room = np.concatenate([np.zeros(side, np.uint8), text, np.zeros(side + 8, np.uint8)])
    loads = np.ndarray(len(room) - 7, "<u8", room, strides=(1,))
    after = side + GRAM
    places = [p for o in range(0, side, 8) for p in (o, after + min(o, side - 8))]
    return (_gram_hash([loads[at + p] for p in places]) & np.uint64(1)).astype(bool)


class _Sketch:
    """A block's anchors by bucket: their distinct gram hashes in the order in which all steps see them."""

    def __init__(self, text: np.ndarray, ends: np.ndarray, length: int, buckets: int):
        self.at, self.grams = anchors(text, ends, length)
        self.doc = np.searchsorted(ends, self.at, "right")
        order = np.argsort(self.grams, kind="stable")
        distinct, first, self.inverse = np.unique(self.grams, return_index=True, return_inverse=True)
        last = np.searchsorted(self.grams[order], distinct, "right") - 1
        bucket = ((distinct >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        short = (distinct & np.uint64(0xFFFFFF)).astype(np.int64)
        self.order = np.argsort((bucket << 24) | short, kind="stable")
        self.short = short[self.order].astype("<u4")
        self.shared = (self.doc[order[last]] != self.doc[first])[self.order] if len(distinct) else np.zeros(0, bool)
        self.odd = _odd_surroundings(text, self.at[first], length)[self.order]
        self.buckets, starts = np.unique(bucket[self.order], return_index=True)
        self.parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(self.order)], strict=True)) if len(starts) else []


_BINARY = pa.binary()


def _planes(x: np.ndarray) -> bytes:
    """Small sorted numbers byte by byte, which Spark's shuffle compresses well."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, 4).T[:3]).tobytes()


def _from_planes(x: bytes) -> np.ndarray:
    planes = np.frombuffer(x, np.uint8).reshape(3, -1).astype(np.uint32)
    return planes[0] | planes[1] << 8 | planes[2] << 16


def _batch(names: str, columns: list[list], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names.split())


def _common(table: pa.Table, crowd: int) -> pa.Table:
    """Of each block's grams in one bucket, which also occur elsewhere and which are crowded, as bits.

    A crowded gram has many blocks whose surroundings of it differ: over ``crowd`` / 2 with each value of a hashed bit.
    """
    blobs = [_from_planes(x) for x in table.column("grams").to_pylist()]
    known = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(g)).astype(bool) for x, g in zip(table.column("shared").to_pylist(), blobs, strict=True)]
    grams = np.concatenate(blobs)
    _, inverse, n = np.unique(grams, return_inverse=True, return_counts=True)
    repeated = n > 1
    repeated[inverse[np.concatenate(known)]] = True
    odd = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(g)) for x, g in zip(table.column("odd").to_pylist(), blobs, strict=True)]
    odds = np.bincount(inverse, np.concatenate(odd), len(n))
    ends = np.cumsum([len(g) for g in blobs])[:-1]
    bits, crowded = ([np.packbits(x).tobytes() for x in np.split(some[inverse], ends)] for some in (repeated, np.minimum(odds, n - odds) > crowd / 2))
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "bits": pa.array(bits, _BINARY), "crowded": pa.array(crowded, _BINARY)})


def _row_hashes(fragments: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """One number for each fragment and its bounds."""
    wide = np.zeros((len(fragments), -(-fragments.shape[1] // 8) * 8), np.uint8)
    wide[:, : fragments.shape[1]] = fragments
    h = _mixed((lo * 256 + hi).astype(np.uint64))
    for word in wide.view("<u8").T:
        h = _mixed(h + word)
    return h


def _cut(text: np.ndarray, at: np.ndarray, lo: np.ndarray, hi: np.ndarray, width: int) -> np.ndarray:
    """``width`` bytes from each position, zero outside ``lo`` to ``hi``."""
    out = np.lib.stride_tricks.sliding_window_view(text, width)[at]
    place = np.arange(width)
    out[(place < lo[:, None]) | (place >= hi[:, None])] = 0
    return out


def _hashes(room: np.ndarray, at: np.ndarray, lo: np.ndarray, hi: np.ndarray, width: int) -> np.ndarray:
    """One number for the text between ``lo`` and ``hi`` of each fragment, a part of them at a time."""
    steps = [slice(i, i + (1 << 15)) for i in range(0, len(at), 1 << 15)]
    return np.concatenate([np.zeros(0, np.uint64), *(_row_hashes(_cut(room, at[i], lo[i], hi[i], width), lo[i], hi[i]) for i in steps)])


def _pieces(
    room: np.ndarray, at: np.ndarray, grams: np.ndarray, lo: np.ndarray, hi: np.ndarray, crowded: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fragment, home, start and end of the pieces that are compared; equal strings of ``length`` bytes share a home.

    A fragment is one piece, at home with its anchor. Where an anchor is crowded, as in
    a passage that many documents quote, the text before and after the passage would
    make all its fragments differ and meet in one place. There each piece holds a few
    neighbouring strings and is at home with the bytes that these have in common.
    """
    width = 2 * length - GRAM
    many = np.where(crowded, -(-(length - GRAM + 1) // PIECE), 1)
    row = np.repeat(np.arange(len(at)), many)
    first = (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)) * PIECE
    split, home, lo, hi = crowded[row], grams[row], lo[row], hi[row]
    lo = np.where(split, np.maximum(lo, first), lo)
    hi = np.where(split, np.minimum(hi, first + PIECE - 1 + length), hi)
    home[split] = _hashes(room, at[row[split]], first[split] + PIECE - 1, first[split] + length, width)
    use = hi - lo >= length
    return row[use], home[use], lo[use], hi[use]


_FOUND = ["block", "bucket", "index", "start", "end", "earliest"]


def _repeats(table: pa.Table, length: int) -> pa.Table:
    """The repeats among one bucket's fragments: for each block the fragment, start, end and first document.

    A bucket below zero holds the places of blocks' fragments, which are passed on.
    """
    if table.column("bucket")[0].as_py() < 0:
        nothing = pa.nulls(table.num_rows, _BINARY)
        return pa.table([table.column("block"), table.column("bucket"), table.column("packed"), table.column("places"), nothing, nothing], _FOUND)
    width, side = 2 * length - GRAM, length - GRAM
    counts = table.column("n").to_pylist()
    packed = [np.frombuffer(pa.decompress(x, n * (width + 18), "zstd"), np.uint8) for x, n in zip(table.column("packed").to_pylist(), counts, strict=True)]

    def all_of(start: int, size: int) -> np.ndarray:
        return np.concatenate([x[start * n : (start + size) * n] for x, n in zip(packed, counts, strict=True)])

    fragments = all_of(0, width).reshape(-1, width)
    lo, hi = all_of(width, 1).astype(np.int64), all_of(width + 1, 1).astype(np.int64)
    first, last = all_of(width + 2, 8).view("<i8"), all_of(width + 10, 8).view("<i8")
    grams = _gram_hash(list(np.ascontiguousarray(fragments[:, side : side + GRAM]).view("<u8").T))
    own = _row_hashes(fragments, lo, hi)
    # equal fragments of different blocks count once, with the first document that has them
    _, pick, inverse = np.unique(own, return_index=True, return_inverse=True)
    lowest = np.full(len(pick), LAST)
    np.minimum.at(lowest, inverse, first)
    pick_gram = grams[pick]
    found = [(np.arange(len(pick)), lo[pick], hi[pick], lowest)]
    order = np.argsort(pick_gram, kind="stable")
    _, starts, sizes = np.unique(pick_gram[order], return_index=True, return_counts=True)
    several = np.repeat(sizes > 1, sizes)
    order, ends = order[several], np.cumsum(sizes[sizes > 1])
    suffixes = np.concatenate([[0], np.cumsum((hi - lo - length + 1)[pick[order]])])
    start = 0
    while start < len(order):
        stop = int(ends[min(len(ends) - 1, max(np.searchsorted(ends, start, "right"), np.searchsorted(suffixes[ends], suffixes[start] + SUFFIXES, "right") - 1))])
        some = order[start:stop]
        group, member, a, b = maximal_repeats(fragments[pick[some]], lo[pick[some]], hi[pick[some]], length)
        if len(group):
            earliest = np.full(group.max() + 1, LAST)
            np.minimum.at(earliest, group, lowest[some[member]])
            found.append((some[member], a, b, earliest[group]))
        start = stop
    fragment, a, b, earliest = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(fragment, kind="stable")
    fragment, a, b, earliest = fragment[order], a[order], b[order], earliest[order]
    from_, to = np.searchsorted(fragment, inverse, "left"), np.searchsorted(fragment, inverse, "right")
    rows, at = [], 0
    for block, bucket, n in zip(table.column("block").to_pylist(), table.column("bucket").to_pylist(), counts, strict=True):
        many = (to - from_)[at : at + n]
        index = np.repeat(np.arange(n), many)
        hit = np.arange(len(index)) - np.repeat(np.cumsum(many) - many, many) + from_[at + index]
        use = earliest[hit] < last[at + index]
        index, hit = index[use], hit[use]
        if len(index):
            packed = [x.tobytes() for x in (index.astype("<u4"), a[hit].astype("u1"), b[hit].astype("u1"), earliest[hit].astype("<i8"))]
            rows.append((block, bucket, *packed))
        at += n
    kinds = [pa.int64(), pa.int32(), *[_BINARY] * 4]
    return pa.Table.from_batches([_batch(" ".join(_FOUND), list(zip(*rows, strict=True)) if rows else [[]] * 6, kinds)])


def _removed(batch: pa.RecordBatch, text: np.ndarray, ends: np.ndarray, gone: np.ndarray, whole: bool) -> pa.RecordBatch:
    """A block's rows with the removed spans of each document and what is left of its text."""
    if whole:  # keep characters of which only a part repeats
        part = np.append((text & 0xC0) == 0x80, False)
        lead = np.flatnonzero(~part)
        char = np.cumsum(~part)[:-1] - 1
        gone = np.minimum.reduceat(gone, lead[:-1])[char] if len(text) and not part[0] else gone
    spans, kept, start = [], [], 0
    for end in ends.tolist():
        own = np.concatenate([[False], gone[start:end], [False]])
        edges = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2)
        spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
        kept.append(text[start:end][~own[1:-1]].tobytes())
        start = end
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    sizes = np.diff(ends, prepend=0)
    return pa.RecordBatch.from_arrays(
        [*batch.columns[1:-1], pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, _BINARY)],
        names=[*batch.schema.names[1:-1], "n_bytes", "spans", "kept"],
    )


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, whole_characters: bool = False, crowd: int = 64
) -> DataFrame:
    """Remove from each text every string of ``length`` bytes that also occurs in a document with a smaller key.

    Returns the columns of ``docs`` without ``text``, and ``n_bytes``, ``spans``
    (maximal removed byte ranges of the UTF-8 text) and ``kept`` (the remaining
    bytes). Strings are judged on the input, overlaps count, and nothing matches
    across documents. With ``whole_characters`` a character goes only if all its
    bytes do, so ``kept`` is valid UTF-8. A null text is empty. A document without
    key comes after all others; rows with equal keys don't affect one another.
    Columns of ``docs`` that are named like a result are replaced. Anchors that over
    ``crowd`` blocks have in different surroundings are spread over the tasks; the
    result is the same.
    """
    if not GRAM < length <= 128:
        raise ValueError(f"length must be {GRAM + 1} to 128")
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    side, width = length - GRAM, 2 * length - GRAM
    others = [c for c in docs.columns if c not in (text, "n_bytes", "spans", "kept")]
    rows = docs.select(F.col(key).cast("long").alias("_rank"), *others, F.col(text).cast("binary").alias("_text"))
    # one shuffle of the text serves all three passes over it
    blocks = rows.mapInArrow(_blocks, "block long, rows binary").repartition(buckets // 4, "block")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, data in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                _, joined, ends, _ = _opened(data.as_py())
                s = _Sketch(joined, ends, length, buckets)
                yield _batch(
                    "block bucket grams shared odd",
                    [
                        [block] * len(s.parts),
                        s.buckets,
                        [_planes(s.short[i:j]) for i, j in s.parts],
                        *([np.packbits(x[i:j]).tobytes() for i, j in s.parts] for x in (s.shared, s.odd)),
                    ],
                    [pa.int64(), pa.int32(), _BINARY, _BINARY, _BINARY],
                )

    common = (
        blocks.mapInArrow(sketched, "block long, bucket int, grams binary, shared binary, odd binary")
        .groupBy("bucket")
        .applyInArrow(lambda table: _common(table, crowd), "block long, bucket int, bits binary, crowded binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "bits", "crowded")).alias("common"))
    )

    def fragmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int64(), _BINARY, _BINARY]
        for b in batches:
            for block, data, marks in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist(), strict=True):
                _, joined, ends, ranks = _opened(data.as_py())
                s = _Sketch(joined, ends, length, buckets)
                bits = {m["bucket"]: [np.frombuffer(m[x], np.uint8) for x in ("bits", "crowded")] for m in marks or ()}
                repeated, crowded = np.zeros((2, len(s.order)), bool)
                for bucket, (i, j) in zip(s.buckets.tolist(), s.parts, strict=True):
                    for marked, x in zip((repeated, crowded), bits[bucket], strict=True):
                        marked[s.order[i:j]] = np.unpackbits(x, count=j - i).astype(bool)
                use = repeated[s.inverse]
                at, grams, doc, crowded = s.at[use] - side, s.grams[use], s.doc[use], crowded[s.inverse][use]
                lo = np.maximum(0, np.concatenate([[0], ends[:-1]])[doc] - at)
                hi = width - np.maximum(0, at + width - ends[doc])
                use = hi - lo >= length
                at, grams, doc, lo, hi, crowded = (x[use] for x in (at, grams, doc, lo, hi, crowded))
                room = np.concatenate([np.zeros(side, np.uint8), joined, np.zeros(width + 8, np.uint8)])
                _, pick, inverse = np.unique(_hashes(room, at + side, lo, hi, width), return_index=True, return_inverse=True)
                first, last = np.full(len(pick), LAST), np.full(len(pick), -LAST - 1)
                np.minimum.at(first, inverse, ranks[doc])
                np.maximum.at(last, inverse, ranks[doc])
                source, home, lo, hi = _pieces(room, at[pick] + side, grams[pick], lo[pick], hi[pick], crowded[pick], length)
                bucket = ((home >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                # distinct fragments are numbered as their first pieces lie in the buckets
                _, earliest = np.unique(source[order], return_index=True)
                number = np.empty(len(pick), np.int64)
                number[np.argsort(earliest)] = np.arange(len(pick))
                present, starts = np.unique(bucket[order], return_index=True)
                places = _ipc(pa.RecordBatch.from_arrays([pa.array(at), pa.array(number[inverse])], names=["at", "fragment"]))
                steps = np.diff(number[source[order]], prepend=0)
                layout = _ipc(pa.RecordBatch.from_arrays([pa.array([x]) for x in (present, starts, steps)], names=["bucket", "start", "steps"]))
                out = [(block, -1 - block % buckets, 0, layout, places)]
                for k, i, j in zip(present.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)], strict=False):
                    own = order[i:j]
                    p = source[own]
                    texts = _cut(room, at[pick[p]] + side, lo[own], hi[own], width)
                    columns = (texts, lo[own].astype("u1"), hi[own].astype("u1"), first[p], last[p])
                    packed = pa.compress(b"".join(x.tobytes() for x in columns), "zstd", asbytes=True)
                    out.append((block, k, j - i, packed, None))
                yield _batch("block bucket n packed places", list(zip(*out, strict=True)), kinds)

    found = (
        blocks.join(common, "block", "left")
        .select("block", "rows", "common")
        .mapInArrow(fragmented, "block long, bucket int, n long, packed binary, places binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _repeats(table, length),
            "block long, bucket int, index binary, start binary, end binary, earliest binary",
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "index", "start", "end", "earliest")).alias("found"))
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for data, found in zip(b.column(0), b.column(1).to_pylist(), strict=True):
                batch, joined, ends, ranks = _opened(data.as_py())
                change = np.zeros(len(joined) + 1, np.int64)
                repeats = [r for r in found or () if r["bucket"] >= 0]
                if repeats:
                    own = next(r for r in found if r["bucket"] < 0)
                    put = pa.ipc.open_stream(own["start"]).read_next_batch()
                    at, fragment = put.column(0).to_numpy(), put.column(1).to_numpy()
                    order = np.argsort(fragment, kind="stable")
                    bounds = np.searchsorted(fragment[order], np.arange(int(fragment.max()) + 2))
                    layout = pa.ipc.open_stream(own["index"]).read_next_batch()
                    base = dict(zip(*(layout.column(i)[0].as_py() for i in (0, 1)), strict=True))
                    numbers = np.cumsum(layout.column(2).flatten().to_numpy())
                    for r in repeats:
                        own = numbers[np.frombuffer(r["index"], "<u4").astype(np.int64) + base[r["bucket"]]]
                        start, end = np.frombuffer(r["start"], "u1").astype(np.int64), np.frombuffer(r["end"], "u1").astype(np.int64)
                        earliest = np.frombuffer(r["earliest"], "<i8")
                        many = bounds[own + 1] - bounds[own]
                        k = np.repeat(np.arange(len(own)), many)
                        where = at[order[np.arange(len(k)) - np.repeat(np.cumsum(many) - many, many) + bounds[own][k]]]
                        later = earliest[k] < ranks[np.searchsorted(ends, where + start[k], "right")]
                        k, where = k[later], where[later]
                        np.add.at(change, where + start[k], 1)
                        np.add.at(change, where + end[k], -1)
                yield _removed(batch, joined, ends, np.cumsum(change[:-1]) > 0, whole_characters)

    results = StructType.fromDDL("n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    schema = StructType([*(docs.schema[c] for c in others), *results])
    return blocks.join(found, "block", "left").select("rows", "found").mapInArrow(cleaned, schema)
