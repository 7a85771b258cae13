"""Dashboard and sample queries over Silver posts and the Gold tables.

"Today" means posts whose processing_date is the date of ``as_of``; the
"last 24 hours" are Gold buckets starting at or after ``as_of`` minus 24 hours,
with no upper bound, so the partial bucket at the lower edge is left out.
Top-k queries keep ``orderBy`` next to ``limit`` so Spark plans them as a
single top-k operator instead of a global sort.  Ties are broken by the
grouping keys, ascending with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.clock import AsOf, as_of_column
from feedloom.operators.cleaning import silver_view



def _day_window():
    return F.expr("INTERVAL 24 HOURS")


# --- Today's dashboards (input: today's Silver posts) ----------------------------


def volume_by_hour_of_day(today: DataFrame) -> DataFrame:
    """Posts per UTC hour of day (0-23) of creation; different creation dates merge."""
    return today.groupBy(F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("tweet_count"))


def top_hashtags(today: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags (occurrences, case-sensitive), ties by tag."""
    return (
        today.select(F.explode("hashtags").alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("usage_count"))
        .orderBy(F.col("usage_count").desc(), F.col("hashtag").asc_nulls_last())
        .limit(k)
    )


def regional_activity(today: DataFrame) -> DataFrame:
    """Posts per region as stored (NULL is its own row)."""
    return today.groupBy("region").agg(F.count(F.lit(1)).alias("tweet_count"))


def sentiment_distribution(posts: DataFrame) -> DataFrame:
    """Posts per sentiment category."""
    return silver_view(posts).groupBy("sentiment_category").agg(F.count(F.lit(1)).alias("count"))


def top_users_by_engagement(today: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` author profiles (username, display_name, followers_count) with the highest mean engagement.

    The follower count is part of the key, so a profile whose count changed
    during the day appears once per count.
    """
    keys = ["username", "display_name", "followers_count"]
    return (
        silver_view(today)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("tweet_count"), F.avg("total_engagement").alias("avg_engagement"))
        .orderBy(F.col("avg_engagement").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys])
        .limit(k)
    )


def engagement_by_influence(today: DataFrame) -> DataFrame:
    """Mean total engagement per author influence tier."""
    return silver_view(today).groupBy("influence_level").agg(F.avg("total_engagement").alias("avg_engagement"))


def tweet_type_distribution(today: DataFrame) -> DataFrame:
    """Posts per post type as stored (NULL is its own row)."""
    return today.groupBy("tweet_type").agg(F.count(F.lit(1)).alias("count"))


# --- Last-24-hours dashboards (input: ranking views over Gold) -------------------


def last_24_hours(view: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Gold rows whose bucket starts at or after ``as_of`` minus 24 hours."""
    return view.where(F.col("hour") >= as_of_column(as_of) - _day_window())


def trending_hashtags_24h(hashtag_view: DataFrame, as_of: AsOf = None, k: int = 15) -> DataFrame:
    """The ``k`` hashtags with the most occurrences over the last 24 hourly buckets."""
    return (
        last_24_hours(hashtag_view, as_of)
        .groupBy("hashtag")
        .agg(F.sum("tweet_count").alias("total_mentions"))
        .orderBy(F.col("total_mentions").desc(), F.col("hashtag").asc_nulls_last())
        .limit(k)
    )


def language_performance_24h(language_view: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per language over the last 24 buckets: posts and the unweighted mean of the hourly means.

    Hours are not weighted by their posts: one hour at 1.0 and one at 0.0 give 0.5.
    """
    return (
        last_24_hours(language_view, as_of)
        .groupBy("language")
        .agg(
            F.sum("tweet_count").alias("total_tweets"),
            F.avg("avg_sentiment").alias("overall_sentiment"),
            F.avg("avg_engagement").alias("overall_engagement"),
        )
    )


def hourly_trending_hashtags(hashtag_view: DataFrame, as_of: AsOf = None, k: int = 5) -> DataFrame:
    """The top ``k`` hashtags of each hour since midnight (UTC) of the ``as_of`` date, in long form."""
    midnight = F.date_trunc("day", as_of_column(as_of))
    return hashtag_view.where((F.col("hour") >= midnight) & (F.col("rank_in_hour") <= k)).select(
        F.hour("hour").alias("hour_of_day"), "hashtag", "tweet_count"
    )


# --- Sample queries over the layers ----------------------------------------------


def table_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each named table, copies and bad rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_engaging_tweets(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the largest non-NULL total engagement, ties by tweet_id."""
    return (
        silver_view(posts)
        .where(F.col("total_engagement").isNotNull())
        .select("tweet_id", "text", "total_engagement")
        .orderBy(F.col("total_engagement").desc(), F.col("tweet_id").asc())
        .limit(k)
    )


def hashtags_by_engagement(hashtags_gold: DataFrame) -> DataFrame:
    """Summed engagement per hashtag over hourly rows; ``tweet_count`` counts hourly rows, not posts."""
    return hashtags_gold.groupBy("hashtag").agg(
        F.sum("total_engagement").alias("total_engagement"), F.count(F.lit(1)).alias("tweet_count")
    )


def region_totals(region_gold: DataFrame) -> DataFrame:
    """Posts per region and the unweighted mean of the hourly sentiment means."""
    return region_gold.groupBy("region").agg(
        F.sum("tweet_count").alias("total_tweets"), F.avg("avg_sentiment").alias("avg_sentiment")
    )


def user_activity(users_gold: DataFrame) -> DataFrame:
    """Author-day rows, most active first, without regrouping across days."""
    return users_gold.select("username", "tweets_count", "followers_count", "total_engagement").orderBy(
        F.col("tweets_count").desc(), F.col("username").asc_nulls_last()
    )


def language_totals(language_gold: DataFrame) -> DataFrame:
    """Posts per language and the unweighted mean of the hourly sentiment means."""
    return language_gold.groupBy("language").agg(
        F.sum("tweet_count").alias("total_tweets"), F.avg("avg_sentiment").alias("avg_sentiment")
    )


def layer_counts(bronze: DataFrame, silver: DataFrame, hashtags_gold: DataFrame) -> DataFrame:
    """Row counts of Bronze, stored Silver and the hourly hashtag table, stacked with a layer label."""
    def count_as(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("tweet_count")).select(F.lit(layer).alias("layer"), "tweet_count")

    return count_as(bronze, "bronze").unionByName(count_as(silver, "silver")).unionByName(
        count_as(hashtags_gold, "gold_hashtags")
    )
