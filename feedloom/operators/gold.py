"""Gold rollups of Silver posts and the ranking views over them.

All rollups are plain ``groupBy().agg()`` plans: Spark aggregates partially in
each map task before the shuffle, so a hot key (one bot account, one viral
tag) reaches the exchange as one pre-aggregated row per task.  Distinct author
counts are exact.  NULL keys form their own group.

``posts`` below is Silver reduced to one row per post
(:func:`feedloom.operators.cleaning.silver_posts`); the functions add the
derived metrics they need themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.derived import text_length, total_engagement


def hour_bucket(ts: str = "created_at") -> Column:
    """The UTC hour that contains ``ts``."""
    return F.date_trunc("hour", F.col(ts))


def _engagement() -> Column:
    return total_engagement(F.col("retweet_count"), F.col("like_count"), F.col("reply_count"), F.col("quote_count"))


def _with_engagement(posts: DataFrame) -> DataFrame:
    if "total_engagement" in posts.columns:
        return posts
    return posts.withColumn("total_engagement", _engagement())


def _length(posts: DataFrame) -> Column:
    return F.col("text_length") if "text_length" in posts.columns else text_length(F.col("text"))


def rollup_columns(posts: DataFrame, *keep: str) -> DataFrame:
    """Only what the stored Gold tables are built from, and ``keep``; a text is reduced to its length."""
    return _with_engagement(posts).select(
        *keep, "created_at", "user_id", "username", "followers_count", "hashtags", "region", "language",
        _length(posts).alias("text_length"), "sentiment_score", "engagement_score", "total_engagement",
    )


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence with its hour, author, sentiment and post engagement."""
    return _with_engagement(posts).select(
        hour_bucket().alias("hour"),
        "user_id",
        "sentiment_score",
        "total_engagement",
        F.explode("hashtags").alias("hashtag"),
    )


def _present(key: str) -> Column:
    """Distinct non-NULL values of a grouping key within its own group: 1, or 0 for the NULL group."""
    return F.max(F.col(key).isNotNull().cast("long"))


# --- Tables the batch job writes -------------------------------------------------


def hashtag_counts_hourly(posts: DataFrame) -> DataFrame:
    """Occurrences per hour and hashtag, with the distinct-tag count of the group (1, or 0 for NULL)."""
    occ = posts.select(hour_bucket().alias("hour"), F.explode("hashtags").alias("hashtag"))
    return occ.groupBy("hour", "hashtag").agg(
        F.count(F.lit(1)).alias("tweet_count"), _present("hashtag").alias("unique_mentions")
    )


def user_counts_daily(posts: DataFrame) -> DataFrame:
    """Posts per UTC day (as a timestamp), user_id and username, with the largest follower count."""
    return posts.groupBy(F.date_trunc("day", F.col("created_at")).alias("day"), "user_id", "username").agg(
        F.count(F.lit(1)).alias("tweets_count"), F.max("followers_count").alias("followers_count")
    )


def region_counts_hourly(posts: DataFrame) -> DataFrame:
    """Posts per hour, region and language, with the distinct-region count of the group."""
    return posts.groupBy(hour_bucket().alias("hour"), "region", "language").agg(
        F.count(F.lit(1)).alias("tweet_count"), _present("region").alias("unique_regions")
    )


def language_stats_hourly(posts: DataFrame) -> DataFrame:
    """Posts, mean text length, mean sentiment and mean engagement score per hour and language."""
    return posts.groupBy(hour_bucket().alias("hour"), "language").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.avg(_length(posts)).alias("avg_tweet_length"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg("engagement_score").alias("avg_engagement"),
    )


# --- Stored Gold tables that the views and dashboards read -----------------------


def popular_hashtags_by_hour(posts: DataFrame) -> DataFrame:
    """Per hour and hashtag: occurrences, distinct authors, mean sentiment and summed post engagement."""
    return (
        hashtag_occurrences(posts)
        .groupBy("hour", "hashtag")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_distinct("user_id").alias("unique_mentions"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.try_sum("total_engagement").alias("total_engagement"),
        )
    )


def active_users_by_day(posts: DataFrame) -> DataFrame:
    """Per UTC date, user_id and username: posts, largest follower count, total engagement, mean sentiment."""
    return (
        _with_engagement(posts)
        .groupBy(F.to_date("created_at").alias("day"), "user_id", "username")
        .agg(
            F.count(F.lit(1)).alias("tweets_count"),
            F.max("followers_count").alias("followers_count"),
            F.try_sum("total_engagement").alias("total_engagement"),
            F.avg("sentiment_score").alias("avg_sentiment"),
        )
    )


def tweet_volume_by_region(posts: DataFrame) -> DataFrame:
    """Per hour, region and language: posts, distinct authors and mean sentiment."""
    return posts.groupBy(hour_bucket().alias("hour"), "region", "language").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )


def tweet_metrics_by_language(posts: DataFrame) -> DataFrame:
    """The hourly language metrics plus distinct authors."""
    return posts.groupBy(hour_bucket().alias("hour"), "language").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.avg(_length(posts)).alias("avg_tweet_length"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def _top_per_hour(counts: DataFrame, name: str) -> DataFrame:
    """The leading ``name`` of each hour: most rows, then most engagement (NULL lowest), then smallest name."""
    w = Window.partitionBy("hour").orderBy(
        F.col("n").desc(), F.col("engagement").desc_nulls_last(), F.col(name).asc()
    )
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("hour", F.col(name).alias(f"top_{name}"))
    )


def hourly_activity_summary(posts: DataFrame) -> DataFrame:
    """One row per hour with posts: totals, plus the top hashtag and the top non-NULL region.

    Totals are taken over posts before any exploding.  Hours without tags or
    regions get NULL for the missing leader.
    """
    posts = _with_engagement(posts).withColumn("hour", hour_bucket())
    totals = posts.groupBy("hour").agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.try_sum("total_engagement").alias("total_engagement"),
    )
    tags = (
        posts.select("hour", "total_engagement", F.explode("hashtags").alias("hashtag"))
        .where(F.col("hashtag").isNotNull())
        .groupBy("hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("n"), F.try_sum("total_engagement").alias("engagement"))
    )
    regions = (
        posts.where(F.col("region").isNotNull())
        .groupBy("hour", "region")
        .agg(F.count(F.lit(1)).alias("n"), F.try_sum("total_engagement").alias("engagement"))
    )
    return (
        totals.join(_top_per_hour(tags, "hashtag"), "hour", "left")
        .join(_top_per_hour(regions, "region"), "hour", "left")
        .select(
            "hour",
            "total_tweets",
            "unique_users",
            "avg_sentiment",
            "total_engagement",
            "top_hashtag",
            "top_region",
        )
    )


# --- Ranking views ---------------------------------------------------------------


def _ranked(df: DataFrame, bucket: str, order: list[Column], name: str) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(bucket).orderBy(*order)))


def popular_hashtags_view(gold: DataFrame) -> DataFrame:
    """Rank hashtags within each hour by occurrences, then hashtag (NULL last)."""
    order = [F.col("tweet_count").desc(), F.col("hashtag").asc_nulls_last()]
    return _ranked(gold, "hour", order, "rank_in_hour")


def active_users_view(gold: DataFrame) -> DataFrame:
    """Rank authors within each day by posts, then user_id and username (NULL last).

    Authors are ranked within groups of equal post count and first id characters;
    the sizes of the groups before are added, so no task sorts all authors of a day.
    """
    group = ["day", "tweets_count", "_start"]
    authors = gold.withColumn("_start", F.substring("user_id", 1, 3))
    earlier = (
        Window.partitionBy("day")
        .orderBy(F.col("tweets_count").desc(), F.col("_start").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = authors.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(*[F.col(c).alias(f"{c}_") for c in group], F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group).orderBy(F.col("user_id").asc_nulls_last(), F.col("username").asc_nulls_last())
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in group]
    ranked = authors.withColumn("_rank", F.row_number().over(within)).join(before, same)
    return ranked.select(*gold.columns, (F.col("_before") + F.col("_rank")).cast("int").alias("rank_in_day"))


def regional_activity_view(gold: DataFrame) -> DataFrame:
    """Rank (region, language) pairs within each hour by posts, then region and language (NULL last)."""
    order = [F.col("tweet_count").desc(), F.col("region").asc_nulls_last(), F.col("language").asc_nulls_last()]
    return _ranked(gold, "hour", order, "rank_in_hour")


def language_metrics_view(gold: DataFrame) -> DataFrame:
    """Rank languages within each hour by posts, then language (NULL last)."""
    order = [F.col("tweet_count").desc(), F.col("language").asc_nulls_last()]
    return _ranked(gold, "hour", order, "rank_in_hour")


# Each stored Gold table with its builder and the time-bucket column it is partitioned by.
GOLD_TABLES = {
    "popular_hashtags_by_hour": (popular_hashtags_by_hour, "hour"),
    "active_users_by_day": (active_users_by_day, "day"),
    "tweet_volume_by_region": (tweet_volume_by_region, "hour"),
    "tweet_metrics_by_language": (tweet_metrics_by_language, "hour"),
    "hourly_activity_summary": (hourly_activity_summary, "hour"),
}

# What tells the rows of each stored Gold table apart.
GOLD_KEYS = {
    "popular_hashtags_by_hour": ["hour", "hashtag"],
    "active_users_by_day": ["day", "user_id", "username"],
    "tweet_volume_by_region": ["hour", "region", "language"],
    "tweet_metrics_by_language": ["hour", "language"],
    "hourly_activity_summary": ["hour"],
}
