"""Analytics over Silver posts: sketches, trends, reply threads and the interaction graph.

Sketch aggregates (HLL for distinct authors, a frequent-items sketch for
heavy-hitter tags, a GK summary for quantiles) are merged partially in each
map task, so a hot key never reaches one task as raw rows.  The graph jobs
iterate joins on DataFrames and checkpoint to the shared checkpoint folder
every few rounds, so lineage stays short and a lost executor costs at most a
few rounds.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.derived import total_engagement
from feedloom.operators.gold import hour_bucket


def _engagement():
    return total_engagement(F.col("retweet_count"), F.col("like_count"), F.col("reply_count"), F.col("quote_count"))


# --- Sketches -------------------------------------------------------------------------------


def approx_unique_users_hourly(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact posts and estimated distinct authors per hour.

    An HLL sketch with 2^``lg_config_k`` buckets (about 0.8% standard error at
    14) is built per hour; the same sketches can be stored and merged across
    hours or days without revisiting the posts.
    """
    return posts.groupBy(hour_bucket().alias("hour")).agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_unique_users"),
    )


def approx_top_hashtags_daily(
    posts: DataFrame, min_share: float = 0.045, max_items_tracked: int = 10_000
) -> DataFrame:
    """Tags holding at least ``min_share`` of a day's occurrences, with sketch-estimated counts.

    A frequent-items sketch tracking ``max_items_tracked`` items per day keeps
    every count within a small fraction of the day's total; at most
    ``1 / min_share`` tags can reach the share, so that many are asked for.
    """
    k = int(math.ceil(1.0 / min_share))
    occurrences = posts.select(F.to_date("created_at").alias("day"), F.explode("hashtags").alias("hashtag")).where(
        F.col("hashtag").isNotNull()
    )
    per_day = occurrences.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(hashtag, {k}, {max_items_tracked})").alias("top"),
    )
    return (
        per_day.select("day", "n", F.explode("top").alias("t"))
        .select("day", F.col("t.item").alias("hashtag"), F.col("t.count").cast("bigint").alias("est_count"), "n")
        .where(F.col("est_count") >= F.col("n") * min_share)
        .drop("n")
    )


def approx_engagement_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of total engagement per UTC day and language.

    ``percentile_approx`` keeps a summary whose rank error is at most
    n / ``accuracy``; ``n`` is exact.
    """
    eng = posts.select(F.to_date("created_at").alias("day"), "language", _engagement().alias("e")).where(
        F.col("e").isNotNull()
    )
    return eng.groupBy("day", "language").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("e", [0.5, 0.95], accuracy).alias("q"),
    ).select("day", "language", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# --- Trends -----------------------------------------------------------------------------------


def hashtag_trend_growth(posts: DataFrame) -> DataFrame:
    """Daily occurrences per hashtag, the previous calendar day's count and the relative change."""
    daily = (
        posts.select(F.to_date("created_at").alias("day"), F.explode("hashtags").alias("hashtag"))
        .groupBy("hashtag", "day")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )
    w = Window.partitionBy("hashtag").orderBy("day")
    prev_day, prev_count = F.lag("day").over(w), F.lag("tweet_count").over(w)
    with_prev = daily.withColumn(
        "prev_count", F.when(prev_day == F.date_sub("day", 1), prev_count).otherwise(F.lit(0)).cast("bigint")
    )
    return with_prev.withColumn(
        "growth",
        F.when(F.col("prev_count") > 0, (F.col("tweet_count") - F.col("prev_count")) / F.col("prev_count")),
    ).select("hashtag", "day", "tweet_count", "prev_count", "growth")


def language_volume_moving_average(posts: DataFrame, days: int = 7) -> DataFrame:
    """Daily posts per language over its active range (missing days 0) and the trailing ``days``-day mean."""
    daily = posts.groupBy("language", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    spans = daily.groupBy("language").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("language", F.explode(F.sequence("first", "last")).alias("day")).alias("c")
    # NULL is a language of its own, so the fill joins null-safely.
    on = F.col("c.language").eqNullSafe(F.col("d.language")) & (F.col("c.day") == F.col("d.day"))
    filled = calendar.join(daily.alias("d"), on, "left").select(
        F.col("c.language").alias("language"),
        F.col("c.day").alias("day"),
        F.coalesce(F.col("d.n"), F.lit(0)).cast("bigint").alias("tweet_count"),
    )
    w = Window.partitionBy("language").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.select(
        "language", "day", "tweet_count", (F.sum("tweet_count").over(w) / F.lit(float(days))).alias("avg_7d")
    )


# --- Reply threads ------------------------------------------------------------------------------


def reply_thread_roots(posts: DataFrame, checkpoint_every: int = 2, max_rounds: int | None = None) -> DataFrame:
    """Resolve each post to the first post of its reply chain by pointer jumping.

    A post's parent is its reply_to_tweet_id when that id is a Silver post.
    Every round replaces each pointer by its target's pointer, doubling the
    links covered, so a chain of length L resolves in about log2(L) rounds of
    one join each.  Posts still unresolved after the last round lie on or lead
    into a loop and get NULL root and depth.
    """
    nodes = posts.select("tweet_id", "reply_to_tweet_id").persist(StorageLevel.MEMORY_AND_DISK)
    ids = nodes.select(F.col("tweet_id").alias("parent"))
    linked = nodes.join(ids, nodes.reply_to_tweet_id == ids.parent, "left").select(
        "tweet_id",
        "reply_to_tweet_id",
        F.col("parent"),
    )
    base = linked.select(
        "tweet_id",
        (F.col("reply_to_tweet_id").isNotNull() & F.col("parent").isNull()).alias("parent_missing"),
        F.coalesce("parent", "tweet_id").alias("ptr"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    total = base.count()
    rounds = max_rounds if max_rounds is not None else max(1, math.ceil(math.log2(max(total, 2)))) + 1

    state = base.select("tweet_id", "ptr", "dist", "done")
    unresolved = None
    for i in range(rounds):
        active = state.where(~F.col("done"))
        left = active.count()
        if left in (0, unresolved):  # every round resolves some post unless only loops are left
            break
        unresolved = left
        target = state.select(
            F.col("tweet_id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
        )
        stepped = active.join(target, active.ptr == target.t_id, "left").select(
            "tweet_id",
            F.col("t_ptr").alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
        )
        previous = state
        state = state.where("done").unionByName(stepped)
        state = state.checkpoint() if (i + 1) % checkpoint_every == 0 else state.persist(StorageLevel.MEMORY_AND_DISK)
        state.count()
        previous.unpersist()
    nodes.unpersist()
    final = base.select("tweet_id", "parent_missing").join(state, "tweet_id")
    return final.select(
        "tweet_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_tweet_id"),
        F.when(F.col("done"), F.col("dist").cast("int")).alias("depth"),
        "parent_missing",
    )


# --- Interaction graph ----------------------------------------------------------------------------


def interaction_edges(posts: DataFrame) -> DataFrame:
    """Weighted author-to-author edges from retweets, replies and quotes; self-loops and NULL ends dropped."""
    targets = F.array("original_user_id", "reply_to_user_id", "quoted_user_id")
    return (
        posts.select(F.col("user_id").alias("src"), F.explode(targets).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def user_interaction_rank(
    posts: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank over the interaction graph with weighted out-links and dangling mass spread evenly.

    Each iteration is one join of ranks to edges and one aggregation by target.
    Authors are numbered first, so that iterations shuffle numbers instead of ids.
    Their joins never broadcast: every iteration would collect a table anew.
    Iteration stops when the total absolute change is below ``tol``.
    """
    edges = interaction_edges(posts).checkpoint()
    ends = edges.select(F.col("src").alias("user_id"), "w").union(edges.select("dst", F.lit(0.0)))
    nodes = ends.groupBy("user_id").agg(F.sum("w").alias("out_w"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("user_id", F.lit(0.0).alias("rank"))
    sources = nodes.select(F.col("user_id").alias("src"), F.col("node").alias("src_node"), "out_w")
    targets = nodes.select(F.col("user_id").alias("dst"), F.col("node").alias("dst_node"))
    links = edges.join(sources, "src").join(targets, "dst")
    links = links.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    ranks = nodes.select("node", (F.col("out_w") > 0).alias("has_out"), F.lit(1.0 / n).alias("rank"))
    for i in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(contrib.withColumnRenamed("dst", "node").hint("merge"), "node", "left")
            .select("node", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"), F.col("rank").alias("old"))
        )
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks.unpersist()
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta:g} after {max_iter} rounds")
    return nodes.join(ranks.hint("merge"), "node").select("user_id", "rank")
