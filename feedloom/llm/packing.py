"""Pack tokenised documents into training sequences of one length, planned by non-negative least squares."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.frames import numbered

#: Words whose token ids a Python worker remembers; those not met again for as long are forgotten.
REMEMBERED = 500_000
#: Stands between words that are encoded together.
MARK = "\x01"
_TAIL = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else the next from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts for a lower-casing byte-level BPE tokenizer that drops white space.

    Such a tokenizer keeps runs of letters and of punctuation apart and never looks
    across white space. So each distinct word is encoded once and looked up
    afterwards, and one of small letters alone can go straight to the BPE model.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.mark = self._encode(MARK)[0]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words. Punctuation after a letter has tokens of its own, so it is looked up apart."""
        cut = {}
        for w in words:
            stem = w.rstrip(_TAIL) if b"<|" not in w else b""
            if stem and len(stem) < len(w) and stem[-3:].decode("utf-8", "ignore")[-1:].lower().isalpha():
                cut[w] = stem, w[len(stem) :]
        together = []
        for w in (words - cut.keys()).union(*cut.values()) - self.known.keys():
            text = w.decode("utf-8", "replace")
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                tokens = self.model.tokenize(w.decode("latin-1").translate(self.letters))
                self.known[w] = np.array([t.id for t in tokens], "<u4").tobytes()
            elif MARK in text:
                self.known[w] = np.array(self._encode(text), "<u4").tobytes()
            else:
                together.append((w, text))
        for i in range(0, len(together), 2000):
            some = together[i : i + 2000]
            ids = np.array(self._encode(f" {MARK} ".join(text for _, text in some)), "<u4")
            ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            start = 0
            for (w, _), end in zip(some, ends, strict=True):
                self.known[w] = ids[start:end].tobytes()
                start = end + 1
        for w, (stem, tail) in cut.items():
            self.known[w] = self.known[stem] + self.known[tail]

    def ids(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # names of special tokens count only as written
        words = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
            new = set().union(*words)
        met = {w: self.older[w] for w in new if w in self.older}
        self.known.update(met)
        self._learn(new - met.keys())
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(definition)


def token_pieces(
    docs: DataFrame, definition: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of ``capacity`` ids and a shorter rest.

    ``definition`` is the tokenizer file's content. Returns ``key``, ``start``,
    ``length``, ``ids_crc32`` and ``doc_tokens``; a null text is one piece with the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                b = whole.slice(at, 256)
                rows, start, length, crc, total = [], [], [], [], []
                for i, ids in enumerate(tokenizer.ids(b.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    for s in range(0, n, capacity):
                        piece = memoryview(ids)[4 * s : 4 * (s + capacity)]
                        rows.append(i)
                        start.append(s)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(n)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(rows, pa.int32())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                    names=["key", "start", "length", "ids_crc32", "doc_tokens"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    pieces = rows.mapInArrow(cut, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long")
    return pieces.withColumnRenamed("key", key)


def combinations(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pairs and triples of present ``lengths`` that fill ``capacity`` exactly: rows of three, zero for no third."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    found = {(int(a), capacity - int(a), 0) for a in lengths if 2 * a >= capacity and present[capacity - a]}
    for a in lengths.tolist():
        rest = capacity - a
        for share in (2, 3, 4, 6, 8, 12):
            b = rest // share
            c = rest - b
            if b and present[b] and present[c]:
                found.add(tuple(sorted((a, b, c), reverse=True)))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Repeats x >= 0 that bring the summed columns closest to ``target``; a column holds up to three row numbers.

    Multiplicative updates: every entry stays non-negative and the squared error never rises.
    """
    used = columns > 0
    size = len(target)
    fit = (target[columns] * used).sum(1).astype(float)
    x = np.full(len(columns), target.sum() / max(1, used.sum()), float)
    for _ in range(rounds):
        made = np.bincount(columns.ravel(), (x[:, None] * used).ravel(), size)
        x *= fit / np.maximum((made[columns] * used).sum(1), 1e-12)
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how often: ``counts[n]`` pieces have length n, the last index is the capacity.

    Least squares over exact fillings settles most pieces; what rounding leaves is
    packed greedily, longest first with the longest that still fits. The plan has a
    bounded number of entries however many pieces there are.
    """
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    columns = combinations(np.flatnonzero(left), capacity)
    if len(columns):
        repeats = np.floor(non_negative_least_squares(columns, left) + 1e-6).astype(np.int64)
        for column, n in zip(columns.tolist(), repeats.tolist(), strict=True):
            lengths = [x for x in column if x]
            n = min([n, *(int(left[x]) // lengths.count(x) for x in lengths)])
            if n > 0:
                for x in lengths:
                    left[x] -= n
                plan.append((tuple(lengths), n))
    while (rest := np.flatnonzero(left)).size:
        lengths, room = [], capacity
        while (fits := np.searchsorted(rest, room, "right")) and room:
            x = int(rest[fits - 1])
            if lengths.count(x) == left[x]:
                rest = np.delete(rest, fits - 1)
                continue
            lengths.append(x)
            room -= x
        n = min(int(left[x]) // lengths.count(x) for x in lengths)
        for x in lengths:
            left[x] -= n
        plan.append((tuple(lengths), n))
    return plan


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, each of ``length`` 1 to ``capacity``.

    Only the histogram of lengths, at most ``capacity`` numbers, reaches the
    driver; pieces find their place by their number among those of equal length.
    """
    placed = numbered(pieces, "length", "_rank", "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in placed.groupBy("length").count().collect():
        counts[length] = n
    entries, sequence = [], 0
    taken = np.zeros(capacity + 1, np.int64)
    for lengths, n in packing_plan(counts):
        offset = 0
        for x in lengths:
            entries.append((x, int(taken[x]), sequence, offset))
            taken[x] += n
            offset += x
        sequence += n
    entries.sort()
    table = np.array(entries, np.int64).reshape(-1, 4)
    firsts = (table[:, 0] << 44) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(firsts, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1], "offset": table[at, 3]})

    return placed.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")
