"""Cross-entropy difference of documents under a target and a background language model (Moore and Lewis, 2010)."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.frames import stored

#: Bytes of text whose distinct words and pairs are counted together.
BLOCK = 24 << 20
#: The counts of a block are dealt into at most two to the power of this many ranges at a time, and at least into 64.
MOST_BITS, LEAST_BITS = 11, 6
SEED = 42
#: Multiplies the hash of a pair's first word, so that "a b" and "b a" differ.
FIRST = np.uint64(0x9E3779B97F4A7C15)

KINDS, SIDES = ("words", "pairs"), ("target", "all")
SUMS = [f"{kind}_{side}" for kind in KINDS for side in SIDES]
COUNTS = [name for kind in KINDS for name in (kind, *[f"{kind}_{side}" for side in SIDES])]
DEALT = "block string, asked boolean, node string, part long, " + ", ".join(f"{name} binary" for name in COUNTS)
REPLIES = "block string, part long, " + ", ".join(f"{name} binary" for name in SUMS) + ", totals array<long>"


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed, with the numbers' lowest bytes first, then their second ones, and so on."""
    raw = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _joined(pieces: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpacked(x, np.int64) for x in pieces.to_pylist()])


def _sequence(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, all words as numbers with a 0 before each text, and each number's hash."""
    ids: defaultdict[bytes, int] = defaultdict(None, {b"": 0})
    ids.default_factory = ids.__len__
    sizes, words = np.zeros(len(texts), np.int32), [np.zeros(0, np.int32)]
    for i, t in enumerate(texts):
        if own := (t or b"").lower().split():
            sizes[i] = len(own)
            words += [np.zeros(1, np.int32), np.fromiter(map(ids.__getitem__, own), np.int32, len(own))]
    return sizes, np.concatenate(words), np.fromiter(map(xxhash.xxh64_intdigest, ids, repeat(SEED)), np.uint64, len(ids))


def _pairs(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hash of each word with the one before it; the first word of a text follows the mark 0."""
    at = np.flatnonzero(words)
    return hashes[words[at - 1]] * FIRST + hashes[words[at]]


def _blocks(rows: DataFrame, target: bool) -> DataFrame:
    """Texts (``key``, ``text``) as numbered words, many texts to a row."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            sizes, words, hashes = _sequence(texts)
            own = pa.concat_arrays(keys)
            values = [[uuid.uuid4().hex], [target], [_packed(sizes)], [_packed(words)], [_packed(hashes)]]
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, values), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)],
                names=["block", "target", "sizes", "words", "hashes", "keys"],
            )

        keys, texts, size = [], [], 0
        for b in batches:
            start = 0
            for i, t in enumerate(b.column(1)):
                texts.append(t.as_py())
                size += len(texts[-1] or b"")
                if size >= BLOCK:
                    keys.append(b.column(0).slice(start, i + 1 - start))
                    yield block()
                    keys, texts, size, start = [], [], 0, i + 1
            keys.append(b.column(0).slice(start))
        if texts:
            yield block()

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        encoded, f"block string, target boolean, sizes binary, words binary, hashes binary, keys array<{kind}>"
    )


def _dealt(
    block: str, asked: bool, part: int, group: int, level: int, bits: int, found: list[tuple[np.ndarray | None, ...]]
) -> pa.RecordBatch:
    """Sorted hashes with their counts, one row for each of the ``2 ** bits`` ranges that make up range ``part``.

    ``found`` holds, for words and then for pairs, the hashes and their counts in the target
    texts and in the documents; None stands for zeros. A range goes to the node of its group.
    """
    parts = (part << bits) + np.arange(1 << bits)
    ends = parts[1:].astype(np.uint64) << np.uint64(64 - level * bits)
    columns = []
    for hashes, *counts in found:
        cuts = np.searchsorted(hashes, ends)
        columns.append([_packed(np.diff(x, prepend=x.dtype.type(0))) for x in np.split(hashes, cuts)])
        columns += [[None] * len(parts) if n is None else [_packed(x) for x in np.split(n, cuts)] for n in counts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([block] * len(parts)),
            pa.array([asked] * len(parts)),
            pa.array([f"{group}-{x}" for x in parts]),
            pa.array(parts, pa.int64()),
            *[pa.array(x, pa.binary()) for x in columns],
        ],
        names=["block", "asked", "node", "part", *COUNTS],
    )


def _block_counts(blocks: DataFrame, bits: int, groups: int) -> DataFrame:
    """How often each word and pair occurs in each block, dealt out by ranges of their hashes.

    A word or pair is sent once for each block that has it, however common it is.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                words, hashes = _unpacked(r["words"], np.int32), _unpacked(r["hashes"], np.uint64)
                order = np.argsort(hashes)
                found = []
                for keys, n in (
                    (hashes[order], np.bincount(words, minlength=len(hashes))[order]),
                    np.unique(_pairs(words, hashes), return_counts=True),
                ):
                    n = n.astype(np.int64)
                    found.append((keys, n, None) if r["target"] else (keys, None, n))
                yield _dealt(r["block"], not r["target"], 0, int(r["block"][:12], 16) % groups, 1, bits, found)

    return blocks.select("block", "target", "words", "hashes").mapInArrow(counted, DEALT)


def _gathered(rows: pa.Table) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """For words, then pairs: the distinct hashes of all rows, where each row's lie among them, and the summed counts."""
    for kind in KINDS:
        keys = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in rows[kind].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = []
        for side in SIDES:
            given = rows[f"{kind}_{side}"].to_pylist()
            n = [np.zeros(len(k), np.int64) if x is None else _unpacked(x, np.int64) for x, k in zip(given, keys, strict=True)]
            sums.append(np.bincount(at, np.concatenate(n), len(distinct)).astype(np.int64))
        yield distinct, np.split(at, np.cumsum([len(x) for x in keys])[:-1]), sums


def _replies(rows: pa.Table, places: list[list[np.ndarray]], sums: list[list[np.ndarray]], totals: list[int]) -> pa.Table:
    """The counts in all texts of what each asking row holds."""
    asked = rows["asked"].to_pylist()
    columns = [
        pa.array([_packed(n[x]) for x, a in zip(at, asked, strict=True) if a], pa.binary())
        for at, both in zip(places, sums, strict=True)
        for n in both
    ]
    kept = rows.filter(rows["asked"])
    return pa.table(
        [kept["block"], kept["part"], *columns, pa.array([totals] * len(kept), pa.list_(pa.int64()))],
        names=["block", "part", *SUMS, "totals"],
    )


def _corpus_counts(counts: DataFrame, bits: int, levels: int, level: int = 1) -> DataFrame:
    """For each block of documents, how often its words and pairs occur in all target texts and in all documents.

    A node adds up one range of hashes over a group of blocks. Before the last level it
    hands its sums on in smaller ranges to nodes of larger groups, and passes their replies
    back, so each level has as many rows for a block however large the corpus is.
    ``totals`` holds, for the range: words in the target texts and in the documents, then
    distinct words in each.
    """

    def summed(rows: pa.Table) -> pa.Table:
        _, places, sums = zip(*_gathered(rows), strict=True)
        return _replies(rows, places, sums, [int(n.sum()) for n in sums[0]] + [int(np.count_nonzero(n)) for n in sums[0]])

    def merged(rows: pa.Table) -> pa.Table:
        node = rows["node"][0].as_py()
        group, part = map(int, node.split("-"))
        found = [(distinct, *sums) for distinct, _, sums in _gathered(rows)]
        group %= 1 << bits * (levels - level - 1)
        return pa.Table.from_batches([_dealt(node, True, part, group, level + 1, bits, found)])

    def returned(rows: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("part")
        sums = [[_joined(found[f"{kind}_{side}"]) for side in SIDES] for kind in KINDS]
        return _replies(rows, [at for _, at, _ in _gathered(rows)], sums, np.sum(found["totals"].to_pylist(), 0).tolist())

    if level == levels:
        return counts.groupBy("node").applyInArrow(summed, REPLIES)
    counts = stored(counts, "word-counts")
    found = _corpus_counts(counts.groupBy("node").applyInArrow(merged, DEALT), bits, levels, level + 1)
    return counts.groupBy("node").cogroup(found.groupBy("block")).applyInArrow(returned, REPLIES)


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", strength: float = 50.0
) -> DataFrame:
    """Score how much better a model of ``target`` predicts each document than a model of all ``docs``.

    Both are word-pair models over every word of both tables. A pair leans on how
    common its word is by itself with the weight of ``strength`` words, and that on
    how common the word is in both tables together with the weight of the model's
    distinct words (Witten and Bell, 1991), so a word that the target lacks counts
    against it. Words and pairs are told apart by 64-bit hashes.

    Returns ``key``, ``n_tokens``, ``target_loss`` and ``background_loss`` (mean
    per token, in nats) and ``score``, their difference: below zero the text is
    more like the target. A text without words scores 0.
    """
    kind = docs.schema[key].dataType.simpleString()
    body = F.col(text).cast("binary").alias("text")
    every = _blocks(docs.select(F.col(key).alias("key"), body), False)
    wanted = _blocks(target.select(F.lit(None).cast(kind).alias("key"), body), True)
    blocks = stored(every.unionByName(wanted), "numbered-words")
    needed = max(1, (blocks.count() - 1).bit_length())
    levels = -(-needed // MOST_BITS)
    bits = max(needed, LEAST_BITS) if levels == 1 else -(-needed // levels)
    counts = _corpus_counts(_block_counts(blocks, bits, 1 << bits * (levels - 1)), bits, levels)

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        r, found = block.drop(["keys"]).to_pylist()[0], found.sort_by("part")
        sizes, words, hashes = _unpacked(r["sizes"], np.int32), _unpacked(r["words"], np.int32), _unpacked(r["hashes"], np.uint64)
        order, at = np.argsort(hashes), np.flatnonzero(words)
        pair = np.unique(_pairs(words, hashes), return_inverse=True)[1]
        now, before, doc = words[at], words[at - 1], np.repeat(np.arange(len(sizes)), sizes)
        totals = np.sum(found["totals"].to_pylist(), 0)
        single = np.zeros((2, len(hashes)))
        for i, side in enumerate(("target", "all")):
            single[i, order] = _joined(found[f"words_{side}"])
        common = single.sum(0) / max(1, totals[:2].sum())
        losses = []
        for i, side in enumerate(("target", "all")):
            n, distinct = totals[i], max(1, totals[i + 2])
            alone = strength * (single[i] + distinct * common) / (n + distinct)
            both = _joined(found[f"pairs_{side}"])
            loss = np.log((single[i] + strength)[before] / (both[pair] + alone[now]))
            losses.append(np.bincount(doc, loss, len(sizes)) / np.maximum(1, sizes))
        return pa.table(
            [block["keys"].combine_chunks().flatten(), pa.array(sizes, pa.int64()), *map(pa.array, (*losses, losses[0] - losses[1]))],
            names=["key", "n_tokens", "target_loss", "background_loss", "score"],
        )

    schema = f"key {kind}, n_tokens long, target_loss double, background_loss double, score double"
    own = blocks.where(~F.col("target")).select("block", "sizes", "words", "hashes", "keys")
    return own.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(scored, schema).withColumnRenamed("key", key)
