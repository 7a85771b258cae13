"""Words of a corpus grouped by spelling: each rare word leads to the common word one edit away.

One edit changes a word's letter counts by at most two in squared distance. Words are
therefore dealt out to blocks of adjacent lengths, one matrix product of letter counts
with themselves gives all distances in a block, and only pairs at most two apart are
compared letter by letter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.frames import stored

#: A word is cut into so many pieces. One edit falls into one of them, and the words of a block share the others.
PIECES = 3
#: A block of more words is split; its parts are compared pairwise by separate tasks.
BLOCK = 1024
#: Small blocks are multiplied together, up to so many words.
TOGETHER = 256
#: Letters held as matrices at a time while pairs are verified.
LETTERS = 1 << 24


def word_counts(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters (a-z, U+00C0 to U+00FF) and how often they occur in all texts.

    A-Z count as a-z. Words of fewer than ``letters`` code points or ``times``
    occurrences are left out. Null texts have no words.
    """
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= times)


def _placed(words: DataFrame) -> DataFrame:
    """Every word in the blocks where its near words are.

    ``short`` is the shorter length of a block's words, and ``piece`` the one that
    may differ; ``key`` stands for both and for the letters around that piece.
    """
    size = F.length("word")
    pieces = [F.struct((size - d).alias("short"), F.lit(i).alias("piece")) for d in (0, 1) for i in range(PIECES)]
    rows = words.select("word", "n", F.explode(F.array(*pieces)).alias("at")).select("word", "n", "at.*")
    before = F.floor(F.col("short") * F.col("piece") / PIECES)
    after = F.col("short") - F.floor(F.col("short") * (F.col("piece") + 1) / PIECES)
    left = F.substring("word", F.lit(1), before.cast("int"))
    right = F.substring("word", (F.length("word") - after + 1).cast("int"), after.cast("int"))
    return rows.withColumn("key", F.xxhash64("short", "piece", left, F.lit("-"), right))


def _one_edit(words: list[str], a: np.ndarray, b: np.ndarray, short: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Which of the pairs differ by one edit and have this piece as the first that it can be in."""
    own, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    longest = max((len(words[i]) for i in own), default=1)
    if len(own) * longest > LETTERS and len(a) > 1:
        halves = zip(*(np.array_split(x, 2) for x in (a, b, short, piece)), strict=True)
        return np.concatenate([_one_edit(words, *half) for half in halves])
    sizes = np.array([len(words[i]) for i in own], np.int64)
    at_a, at_b = at[: len(a)], at[len(a) :]
    equal = []
    for step in (1, -1):
        letters = np.array([words[i][::step] for i in own], f"U{longest}").view(np.uint32).reshape(len(own), longest)
        equal.append(np.argmin(letters[at_a] == letters[at_b], axis=1))
    first, last = equal
    start, end = short * piece // PIECES, short * (piece + 1) // PIECES
    edit = first + last >= np.maximum(sizes[at_a], sizes[at_b]) - 1
    return edit & (first >= start) & (last >= short - end) & ((piece == 0) | (last < short - start))


def _near(block: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
    """For each word of some blocks its near words there: how many, and the most frequent one."""
    words = block.column("word").to_pylist()
    n, short, piece, part, low, high = (block.column(c).to_numpy() for c in ("n", "short", "piece", "part", "low", "high"))
    sizes = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    letters = codes - np.where(codes < 192, 97, 166)  # a-z, then U+00C0 to U+00FF
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * 90 + letters, minlength=90 * len(words))
    counts = counts.reshape(-1, 90).astype(np.float64 if sizes.max() > 2000 else np.float32)
    squares = (counts * counts).sum(1)
    near = squares[:, None] + squares - 2 * (counts @ counts.T) <= 2
    cell = np.searchsorted(ends, np.arange(len(words)), side="right")
    near &= cell[:, None] == cell
    a, b = np.nonzero(np.triu(near, 1))
    keep = (short[a] == short[b]) & (piece[a] == piece[b]) & (sizes[a] + sizes[b] <= 2 * short[a] + 1)
    keep &= (low[a] == high[a]) | (part[a] != part[b])
    a, b = a[keep], b[keep]
    keep = _one_edit(words, a, b, short[a], piece[a])
    a, b = np.concatenate([a[keep], b[keep]]), np.concatenate([b[keep], a[keep]])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    own, first, found = np.unique(a[order], return_index=True, return_counts=True)
    form = b[order][first]
    columns = [pa.array([words[i] for i in own], pa.string()), found, n[form], pa.array([words[i] for i in form], pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "found", "form_n", "form"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows that come sorted by block."""
    left: pa.Table | None = None

    def whole_blocks(rows: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
        keys = [rows.column(c).to_numpy() for c in ("key", "low", "high")]
        ends = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        ends = np.append(ends, rows.num_rows) if last else ends
        out, start = [], 0
        while start < (ends[-1] if len(ends) else 0):
            i = np.searchsorted(ends, start, side="right")
            j = max(i, np.searchsorted(ends, start + TOGETHER, side="right") - 1)
            if ends[j] - start > 1:
                out.append(_near(rows.slice(start, ends[j] - start), ends[i:j] - start))
            start = int(ends[j])
        return out, rows.slice(start)

    for b in batches:
        if b.num_rows:
            rows = pa.Table.from_batches([b])
            rows = rows if left is None else pa.concat_tables([left, rows]).combine_chunks()
            out, left = whole_blocks(rows, last=False)
            yield from out
    if left is not None and left.num_rows:
        yield from whole_blocks(left, last=True)[0]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word ``form`` with its count ``form_n``, for words that have any.

    Two words are near if one inserted, deleted or replaced code point turns one into the
    other. Of equally frequent near words, the first in code-point order is named.
    """
    rows = _placed(words)
    crowd = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    rows = rows.join(crowd, "key", "left").withColumn("part", part)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("with"))
    rows = rows.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")}).drop("parts", "with")
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "key", "low", "high").sortWithinPartitions("key", "low", "high")
    found = rows.mapInArrow(_compared, "word string, found long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("below"), "form"))
    near = found.groupBy("word").agg(F.sum("found").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", "best.form", (-F.col("best.below")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where ``form`` leads when followed to its end; forms must not go round in circles."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        reached = ahead.select("word", "root")
        if ahead.where("next is not null").isEmpty():
            return reached


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Group the distinct words of ``words`` (``word``, ``n``) by spelling.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``times`` (2 or more) times as often as the word itself; ``root`` is where the forms lead
    in the end. Returns one row per word: ``word``, ``n``, ``n_near`` (0 if none),
    ``form`` and ``form_n`` (null if none) and ``root`` (the word itself if it has
    no form). No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    known = words.join(near_words(words), "word", "left")
    leads = F.col("form_n") >= times * F.col("n")
    known = stored(
        known.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("form")).alias("form"),
            F.when(leads, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
