"""How posts spread, authors stay and tags go together, and how past figures changed with late posts.

``posts`` is Silver reduced to one row per post; ``silver`` is the stored history
with its copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.cleaning import keep_first, silver_posts
from feedloom.operators.gold import rollup_columns


def reactions(posts: DataFrame) -> DataFrame:
    """One row per reference to another post: its id, the kind of reaction, its author and time."""
    kinds = {"retweets": "original_tweet_id", "replies": "reply_to_tweet_id", "quotes": "quoted_tweet_id"}
    named = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("tweet_id")) for kind, c in kinds.items()])
    each = posts.select(F.explode(named).alias("r"), "user_id", "created_at").where("r.tweet_id IS NOT NULL")
    return each.select("r.tweet_id", "r.kind", "user_id", "created_at")


def half_time(made: DataFrame) -> DataFrame:
    """For each ``tweet_id`` the earliest time by which at least half of its reactions were made.

    Reactions are counted per minute first, so that only one minute of a post with
    very many of them has to be sorted.
    """
    minute = F.date_trunc("minute", "created_at").alias("minute")
    counts = made.groupBy("tweet_id", minute).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("tweet_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns({"reached": F.sum("n").over(so_far), "total": F.sum("n").over(Window.partitionBy("tweet_id"))})
    half = F.ceil(F.col("total") / 2)
    at = counts.where((F.col("reached") >= half) & (F.col("reached") - F.col("n") < half))
    at = at.select("tweet_id", "minute", (half - F.col("reached") + F.col("n")).alias("place"))
    within = made.select("tweet_id", minute, "created_at").join(at, ["tweet_id", "minute"])
    rank = F.row_number().over(Window.partitionBy("tweet_id").orderBy("created_at"))
    return within.withColumn("rank", rank).where("rank = place").select("tweet_id", F.col("created_at").alias("half_at"))


def post_spread(posts: DataFrame) -> DataFrame:
    """Per post that others refer to: its retweets, replies and quotes, their distinct authors and how fast they came."""
    made = reactions(posts)
    kinds = [F.count_if(F.col("kind") == k).alias(k) for k in ("retweets", "replies", "quotes")]
    counts = made.groupBy("tweet_id").agg(*kinds, F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    users = made.where("user_id IS NOT NULL").select("tweet_id", "user_id").distinct().groupBy("tweet_id")
    users = users.agg(F.count(F.lit(1)).alias("unique_users"))
    own = posts.select("tweet_id", F.col("created_at").alias("posted_at"))
    spread = counts.join(users, "tweet_id", "left").join(half_time(made), "tweet_id").join(own, "tweet_id", "left")
    return spread.select(
        "tweet_id", "retweets", "replies", "quotes", F.coalesce("unique_users", F.lit(0)).alias("unique_users"),
        "posted_at", "first_at", "last_at", "half_at",
    )


def author_cohorts(posts: DataFrame) -> DataFrame:
    """How many of each week's new authors post in each later week; weeks start on Monday, 00:00 UTC."""
    weeks = posts.where("user_id IS NOT NULL").select("user_id", F.to_date(F.date_trunc("week", "created_at")).alias("week")).distinct()
    first = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = first.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_authors"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_authors"))).over(Window.partitionBy("cohort_week"))
    sized = active.withColumn("authors", size)
    return sized.select("cohort_week", "weeks_later", "authors", "active_authors", (F.col("active_authors") / F.col("authors")).alias("retention"))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Hashtags used in one post, with how much more often than chance; tags count as stored and once per post."""
    tags = F.array_sort(F.array_distinct(F.array_compact("hashtags")))
    tagged = posts.select(tags.alias("tags")).where(F.size("tags") > 0)
    counts = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    one = tagged.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "hashtag_a"))
    both = one.select("hashtag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("hashtag_b"))
    pairs = both.groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("tag").alias(f"hashtag_{side}"), F.col("n").alias(f"posts_{side}")), f"hashtag_{side}")
    total = tagged.agg(F.count(F.lit(1)).alias("total"))
    lift = F.col("posts") * F.col("total") / (F.col("posts_a").cast("double") * F.col("posts_b"))
    return pairs.crossJoin(F.broadcast(total)).select("hashtag_a", "hashtag_b", "posts", "posts_a", "posts_b", lift.alias("lift"))


def silver_as_of(silver: DataFrame, day: str | dt.date) -> DataFrame:
    """Silver posts as they stood when the UTC date ``day`` ended."""
    midnight = F.date_add(F.lit(str(day)).cast("date"), 1).cast("timestamp")
    return silver_posts(silver.where(F.col("processed_at") < midnight))


def metric_revisions(silver: DataFrame) -> DataFrame:
    """Each day's figures as of every date on which posts of that day were added to Silver.

    A version's figures are those of :func:`silver_as_of`. They add up over the
    versions before it, so the history is read once, not once per version.
    """
    posts = keep_first(silver, ["tweet_id"], [F.col("processed_at").asc()])
    posts = rollup_columns(posts, F.to_date("processed_at").alias("version")).withColumn("day", F.to_date("created_at"))
    added = posts.groupBy("day", "version").agg(
        F.count(F.lit(1)).alias("posts_added"),
        F.sum("total_engagement").alias("engagement"),
        F.sum("sentiment_score").alias("sentiment"),
        F.count("sentiment_score").alias("rated"),
    )
    first = posts.where("user_id IS NOT NULL").groupBy("day", "user_id").agg(F.min("version").alias("version"))
    users = first.groupBy("day", "version").agg(F.count(F.lit(1)).alias("users_added"))
    so_far = Window.partitionBy("day").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return added.join(users, ["day", "version"], "left").select(
        "day",
        "version",
        F.sum("posts_added").over(so_far).alias("posts"),
        "posts_added",
        F.coalesce(F.sum("users_added").over(so_far), F.lit(0)).alias("unique_users"),
        F.sum("engagement").over(so_far).alias("total_engagement"),
        (F.sum("sentiment").over(so_far) / F.nullif(F.sum("rated").over(so_far), F.lit(0))).alias("avg_sentiment"),
    )
