"""The tree of everything that conversations begin with, with what sharing each beginning would save.

Conversations that start with the same turns share the nodes of those turns. Every
node is known by a digest of its turns. Each task numbers the distinct digests of its
conversations with a minimal perfect hash, adds their values up in flat arrays, from
the deepest nodes to their parents, and the tasks' sums per node are added in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.frames import numbered, stored

#: Longer conversations are cut into bands of so many turns, which separate tasks may handle.
BAND = 4096
#: Rows whose nodes share one table.
SHARD = 1 << 18
#: Conversation numbers that are joined into one text before hashing.
TOGETHER = 256

NODE = ["a", "b"]
PARENT = ["up_a", "up_b"]


class NodeTable:
    """A minimal perfect hash of distinct pairs (``a``, ``b``): each gets its own slot from 0 to their number less one.

    Pairs that are alone in their place of a table twice their number keep it;
    the others go on to the next, smaller table.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        used = 0
        while len(a):
            at = self._place(a, b, len(self.levels), 2 * len(a))
            alone = np.bincount(at, minlength=2 * len(a)) == 1
            slots = used + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            own = alone[at]
            self.a[slots[at[own]]], self.b[slots[at[own]]] = a[own], b[own]
            used += int(own.sum())
            a, b = a[~own], b[~own]

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (a.astype(np.uint64) + b.astype(np.uint64) * np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each pair; -1 for pairs that the table doesn't hold."""
        found = np.full(len(a), -1)
        left = np.arange(len(a))
        for level, (alone, slots) in enumerate(self.levels):
            at = self._place(a[left], b[left], level, len(alone))
            own = alone[at]
            found[left[own]] = slots[at[own]]
            left = left[~own]
        held = np.flatnonzero(found >= 0)
        same = (self.a[found[held]] == a[held]) & (self.b[found[held]] == b[held])
        found[held[~same]] = -1
        return found


def _digest(sums: list[Column]) -> list[Column]:
    """Two longs from four sums of 32-bit numbers."""
    return [F.shiftleft(sums[i] % (1 << 31), 32) + sums[i + 1] % (1 << 32) for i in (0, 2)]


def conversation_paths(turns: DataFrame, key: str, order: str, role: str, text: str, band: int) -> DataFrame:
    """One row per turn: its conversation ``conv``, ``depth`` (from 1), node, parent node and the turn's length.

    A digest adds up hashes of each turn with its place, so that a conversation that
    holds most turns can be added up in parts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(order).alias("turn"), said.alias("said"), F.length(text).cast("long").alias("chars")
    )
    by = ["conv", "turn", "said"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered(rows.repartitionByRange(tasks, *by).sortWithinPartitions(*by), "conv", "at", "turns")
    placed = F.md5(F.concat(F.col("at").cast("string"), F.lit(":"), F.col("said")))
    pieces = {f"h{i}": F.conv(F.substring(placed, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)}
    rows = rows.withColumns(pieces | {"band": F.floor(F.col("at") / band)})
    earlier = Window.partitionBy("conv").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("conv", "band").agg(*[F.sum(h).alias(h) for h in pieces])
    bands = bands.select("conv", "band", *[F.sum(h).over(earlier).alias(f"{h}_before") for h in pieces]).where("band > 0")
    within = Window.partitionBy("conv", "band").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.sum(h).over(within).alias(f"{h}_sum") for h in pieces]).join(bands, ["conv", "band"], "left")
    sums = [F.col(f"{h}_sum") + F.coalesce(f"{h}_before", F.lit(0)) for h in pieces]
    node = [c.alias(n) for c, n in zip(_digest(sums), NODE, strict=True)]
    parent = [c.alias(n) for c, n in zip(_digest([s - F.col(h) for s, h in zip(sums, pieces, strict=True)]), PARENT, strict=True)]
    return stored(rows.select("conv", "band", (F.col("at") + 1).alias("depth"), *node, *parent, "chars"), "paths")


def _runs(batches: Iterator[pa.RecordBatch], by: list[str], least: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of at least ``least`` rows that never part rows with equal values in ``by``."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if sum(x.num_rows for x in held) < least:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        keys = [rows.column(c).to_numpy() for c in by]
        last = int(np.argmax(np.all([k == k[-1] for k in keys], axis=0)))
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _adder(band: int):
    """A function over rows sorted by conversation and band.

    It gives for the nodes of each shard the sums of ``saved`` and ``leaves`` over the nodes
    below them in their band, themselves included.
    """

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, ["conv", "band"], SHARD):
            if not rows.num_rows:
                continue
            distinct = rows.group_by(NODE).aggregate([])
            table = NodeTable(*(distinct.column(c).to_numpy() for c in NODE))
            a, b, up_a, up_b, depth = (rows.column(c).to_numpy() for c in [*NODE, *PARENT, "depth"])
            slot = table.slots(a, b)
            level, parent = np.zeros((2, len(table.a)), np.int64)
            level[slot] = (depth - 1) % band
            parent[slot] = table.slots(up_a, up_b)
            sums = []
            for c in ("saved", "leaves"):
                flat = np.zeros(len(table.a), np.int64)
                np.add.at(flat, slot, rows.column(c).to_numpy())
                sums.append(flat)
            order = np.argsort(level, kind="stable")
            starts = np.searchsorted(level[order], np.arange(1, level.max() + 2))
            for d in range(len(starts) - 1, 0, -1):  # the tops of bands have no parent here
                own = order[starts[d - 1] : starts[d]]
                for flat in sums:
                    np.add.at(flat, parent[own], flat[own])
            columns = [pa.array(c) for c in (table.a, table.b, *sums)]
            yield pa.RecordBatch.from_arrays(columns, names=[*NODE, "saved", "leaves"])

    return added_up


def below(paths: DataFrame, nodes: DataFrame, band: int) -> DataFrame:
    """``saved`` and ``leaves`` of every node added up over all nodes below it, itself included.

    A node's own values count in the conversation ``conv`` that it is named after,
    whose path holds all nodes above it. What a later band of a conversation adds up
    to counts at the last turn of each earlier one.
    """
    columns = ["conv", "band", "depth", *NODE, *PARENT, "saved", "leaves"]
    zero = F.lit(0).cast("long")
    later = nodes.where("band > 0").groupBy("conv", "band").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    later = later.select("conv", F.explode(F.sequence(F.lit(0).cast("long"), F.col("band") - 1)).alias("band"), "saved", "leaves")
    later = later.groupBy("conv", "band").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    later = paths.where(F.col("depth") % band == 0).join(later, ["conv", "band"])
    rows = paths.withColumns({"saved": zero, "leaves": zero}).select(*columns)
    rows = rows.unionByName(nodes.select(*columns)).unionByName(later.select(*columns))
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "conv", "band").sortWithinPartitions("conv", "band")
    sums = rows.mapInArrow(_adder(band), "a long, b long, saved long, leaves long")
    return sums.groupBy(*NODE).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversations of each node as texts of at most ``TOGETHER`` numbers joined by commas."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, conv = (batch.column(c).to_numpy() for c in (*NODE, "conv"))
        starts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(a)]
        cuts = [i for s, e in zip(starts, starts[1:], strict=False) for i in range(s, e, TOGETHER)]
        names = [str(c) for c in conv.tolist()]
        texts = [",".join(names[i:j]) for i, j in zip(cuts, [*cuts[1:], len(a)], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(conv[cuts]), pa.array(texts)], names=[*NODE, "conv", "names"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its texts, which come in order."""
    node, sha = None, None
    for batch in batches:
        done = []
        for a, b, names in zip(*(batch.column(c).to_pylist() for c in (*NODE, "names")), strict=True):
            if (a, b) == node:
                sha.update(b"," + names.encode())
                continue
            if sha:
                done.append((*node, sha.hexdigest()))
            node, sha = (a, b), hashlib.sha256(names.encode())
        yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), d, strict=True)) for d in done], HASHED)
    if sha:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": sha.hexdigest()}], HASHED)


HASHED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined numbers of the conversations that end at each node."""
    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [*NODE, "conv"]
    listed = ends.select(*by).repartitionByRange(tasks, *by).sortWithinPartitions(*by)
    listed = listed.mapInArrow(_listed, "a long, b long, conv long, names string")
    listed = listed.repartition(tasks, *NODE).sortWithinPartitions(*by)
    return listed.mapInArrow(_hashed, "a long, b long, ends_sha256 string")


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    band: int = BAND,
) -> DataFrame:
    """Every distinct sequence of turns that conversations begin with, one row per node of their tree.

    ``key`` is the smallest conversation with that beginning, ``depth`` its number of
    turns, ``parent`` the smallest conversation of the node above (null for the root),
    ``n_convs`` the conversations with that beginning, ``n_children`` the nodes right
    below, ``n_leaves`` the nodes without children in its subtree, ``saved_chars`` the
    code points that need not be stored again if all nodes of its subtree are stored
    once, and ``ends_sha256`` the SHA-256 of the comma-joined numbers of the
    conversations that end there.

    Turns are taken by ``order``, null first; of turns with equal order, the place is
    decided by their contents. A null role or text is empty. Turns without ``key`` are
    left out. ``conversations`` may name conversations without turns in its column
    ``key``; they end at the root. No conversations give no rows. Conversations of more
    than ``band`` turns are handled in parts.
    """
    paths = conversation_paths(turns, key, order, role, text, band)
    last = paths.groupBy("conv").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("conv", *[f"last.{c}" for c in NODE])
    if conversations is not None:
        named = conversations.select(F.col(key).cast("long").alias("conv")).where("conv is not null").distinct()
        last = named.join(last, "conv", "full").select("conv", *[F.coalesce(c, F.lit(0)).alias(c) for c in NODE])
    last = stored(last, "conversation-ends")

    same = [F.min(c).alias(c) for c in ("band", "depth", *PARENT, "chars")]
    nodes = paths.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), *same)
    nodes = stored(nodes, "prefix-nodes")
    children = nodes.groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children")).withColumnsRenamed(dict(zip(PARENT, NODE, strict=True)))
    n_children = F.coalesce("n_children", F.lit(0)).alias("n_children")
    nodes = nodes.join(children, NODE, "left").select(*nodes.columns, n_children).withColumns(
        {"saved": (F.col("n_convs") - 1) * F.col("chars"), "leaves": (F.col("n_children") == 0).cast("long")}
    )
    nodes = stored(nodes, "prefix-nodes")

    kept = ["conv", "depth", *NODE, *PARENT, "n_convs", "n_children"]
    whole = nodes.select(*kept).join(below(paths, nodes, band), NODE)
    top = nodes.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")
    )
    root = last.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").crossJoin(top)
    none = F.lit(None).cast("long")
    root = root.select(
        "conv", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in NODE],
        *[none.alias(c) for c in PARENT], "n_convs", "n_children",
        F.coalesce("saved", F.lit(0)).alias("saved"), F.coalesce("leaves", F.lit(1)).alias("leaves"),
    )
    whole = stored(whole.unionByName(root), "prefix-tree")
    above = whole.select(F.col("conv").alias("parent"), *[F.col(c).alias(p) for c, p in zip(NODE, PARENT, strict=True)])
    found = whole.join(above, PARENT, "left").join(ends_digest(last), NODE, "left")
    return found.select(
        F.col("conv").alias(key),
        "depth",
        "parent",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
