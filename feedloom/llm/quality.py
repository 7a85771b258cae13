"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from feedloom.llm.frames import stored

FEATURES = (
    "log_bytes", "upper", "digits", "dots", "marks", "other_bytes", "word_length", "long_words", "short_words",
    "distinct_words", "commonest_word", "distinct_lines", "line_length", "doubled_words", "odd_endings", "lone_marks",
)
_ALL = bytes(range(256))
_NOT_UPPER = bytes(c for c in _ALL if not 65 <= c <= 90)
_NOT_DIGIT = bytes(c for c in _ALL if not 48 <= c <= 57)
_NOT_MARK = bytes(c for c in _ALL if chr(c) not in "#$%&*|!@^~=+<>{}[]\\_/")
_NOT_HIGH = _ALL[:128]


def features(text: bytes | None) -> list[float]:
    """``FEATURES`` of a whole UTF-8 text; an empty or null text has zeros."""
    t = text or b""
    words = t.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(t)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = t.split(b"\n")
    lengths = np.fromiter(map(len, words), np.int64, n)
    letters = size - n + 1
    marks = len(t.translate(None, _NOT_MARK))
    return [
        math.log1p(size),
        len(t.translate(None, _NOT_UPPER)) / letters,
        len(t.translate(None, _NOT_DIGIT)) / letters,
        (t.count(b".") + t.count(b",")) / n,
        marks / letters,
        len(t.translate(None, _NOT_HIGH)) / letters,
        float(lengths.mean()),
        float((lengths > 14).mean()),
        float((lengths < 4).mean()),
        len(counts) / n,
        max(counts.values()) / n,
        len(set(lines)) / len(lines),
        math.log1p(size / len(lines)),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(not w[-1:].isalnum() and w[-1] < 128 and w[-1:] not in b".,;:" for w in counts) / len(counts),
        (counts.get(b"|", 0) + counts.get(b"-", 0)) / n,
    ]


def document_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``features`` (array of doubles, in the order of ``FEATURES``)."""
    others = [c for c in docs.columns if c != text]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [features(t.as_py()) for t in b.column(b.num_columns - 1)]
            found = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], found], names=[*b.schema.names[:-1], "features"])

    schema = docs.select(*others).schema.add("features", ArrayType(DoubleType()))
    return docs.select(*others, F.col(text).cast("binary").alias("_text")).mapInArrow(measured, schema)


def _split(g: np.ndarray, h: np.ndarray, lo: int, hi: int) -> tuple[float, int]:
    """The best cut of bins lo to hi by the gain of a Newton step; gradients and curvatures are given by bin."""
    if hi - lo < 2:
        return 0.0, lo
    a, b = np.cumsum(g[lo:hi]), np.cumsum(h[lo:hi])
    gain = a[:-1] ** 2 / (b[:-1] + 1) + (a[-1] - a[:-1]) ** 2 / (b[-1] - b[:-1] + 1) - a[-1] ** 2 / (b[-1] + 1)
    best = int(np.argmax(gain))
    return float(gain[best]), lo + best + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree with up to four leaves over one feature's bins, as a value for each bin."""
    out = np.zeros(len(g))
    _, middle = _split(g, h, 0, len(g))
    for lo, hi in ((0, middle), (middle, len(g))):
        _, cut = _split(g, h, lo, hi)
        for i, j in ((lo, cut), (cut, hi)):
            if i < j:
                out[i:j] = g[i:j].sum() / (h[i:j].sum() + 1)
    return out


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's grid into four quadrants: its gain and a value for each cell."""
    a, b = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def quadrants(x: np.ndarray) -> tuple[np.ndarray, ...]:
        low = x[:-1, :-1]
        return low, x[:-1, -1:] - low, x[-1:, :-1] - low, x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + low

    gs, hs = quadrants(a), quadrants(b)
    gain = sum(x * x / (y + 1) for x, y in zip(gs, hs, strict=True))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    v = [float(x[i, j] / (y[i, j] + 1)) for x, y in zip(gs, hs, strict=True)]
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = v
    return float(gain[i, j] - a[-1, -1] ** 2 / (b[-1, -1] + 1)), out


@dataclass
class AdditiveModel:
    """Log odds as a sum of one table per feature and one per chosen pair of features."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    grids: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    coarse: int = 4

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def log_odds(self, b: np.ndarray) -> np.ndarray:
        out = np.full(len(b), self.base)
        for k, table in enumerate(self.tables):
            out += table[b[:, k]]
        for (i, j), grid in zip(self.pairs, self.grids, strict=True):
            out += grid[b[:, i] // self.coarse, b[:, j] // self.coarse]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(x)), -30, 30)))

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, bins: int = 64, rounds: int = 150, pairs: int = 10, rate: float = 0.15
    ) -> AdditiveModel:
        """Boost shallow trees over the features in turn, then over the pairs that explain most of what is left.

        Without labels of both kinds the model is the smoothed share of label 1.
        """
        y = y.astype(float)
        share = (y.sum() + 1) / (len(y) + 2)
        m = cls(base=math.log(share / (1 - share)))
        m.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
        m.tables = [np.zeros(len(e) + 1) for e in m.edges]
        if len(np.unique(y)) < 2:
            return m
        b = m.bins(x)
        odds = np.full(len(y), m.base)

        def steps() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-odds))
            return y - p, p * (1 - p)

        for _ in range(rounds):
            for k, table in enumerate(m.tables):
                g, h = steps()
                add = rate * _tree(np.bincount(b[:, k], g, len(table)), np.bincount(b[:, k], h, len(table)))
                table += add
                odds += add[b[:, k]]
        c = b // m.coarse
        width = bins // m.coarse + 1

        def grid(i: int, j: int) -> tuple[float, np.ndarray]:
            cell = c[:, i] * width + c[:, j]
            return _cross(*(np.bincount(cell, v, width * width).reshape(width, width) for v in steps()))

        every = [(i, j) for i in range(len(m.tables)) for j in range(i)]
        m.pairs = sorted(every, key=lambda p: -grid(*p)[0])[:pairs]
        m.grids = [np.zeros((width, width)) for _ in m.pairs]
        for _ in range(rounds // 3):
            for (i, j), table in zip(m.pairs, m.grids, strict=True):
                add = rate * grid(i, j)[1]
                table += add
                odds += add[c[:, i], c[:, j]]
        return m


def _held_out(key: str, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(True))


def learned(
    rows: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", folds: int = 5, sample: int = 20_000
) -> AdditiveModel:
    """The model of ``label`` that at most ``sample`` labelled rows of ``rows`` (``key``, ``features``) teach.

    They are chosen by a hash of their key, so that about ``sample`` labels remain of
    more. Rows of the held-out fold, without key or with a null label teach nothing;
    where labels repeat, the highest counts. Only the chosen rows leave the executors.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~_held_out(key, folds)).groupBy(key).agg(F.max(label).alias("_label"))
    share = min(1.0, 0.95 * sample / max(1, known.count()))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)))
    taught = rows.join(F.broadcast(known.limit(sample)), key).select("features", "_label").limit(sample).toPandas()
    x = np.array(taught["features"].tolist(), float).reshape(-1, len(FEATURES))
    y = taught["_label"].to_numpy()
    order = np.lexsort([*x.T, y])  # the model doesn't depend on how rows are dealt out
    return AdditiveModel.fit(x[order], y[order])


def good_text(model: AdditiveModel, text: Column, threshold: float = 0.3) -> Column:
    """Whether the model gives a text at least ``threshold``; null and empty texts are scored like any other."""

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))) >= threshold)

    return good(text.cast("binary"))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    folds: int = 5,
    threshold: float = 0.3,
) -> DataFrame:
    """Score every text of ``docs`` for quality as ``labels`` marks it.

    Returns ``key``, ``held_out`` (crc32 of the key as text leaves no rest modulo
    ``folds``; such rows teach nothing), ``score`` (0 to 1) and ``predicted`` (1
    from ``threshold`` on). Null and empty texts are scored like any other; a row
    without key is held out.
    """
    rows = stored(document_features(docs.select(key, text), text), "text-features")
    model = docs.sparkSession.sparkContext.broadcast(learned(rows, labels, key, label, folds))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(np.array(x.tolist(), float).reshape(-1, len(FEATURES))))

    scores = rows.select(key, _held_out(key, folds).alias("held_out"), score("features").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
