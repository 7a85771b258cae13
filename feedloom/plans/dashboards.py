"""Dashboards served from the stored layers.

In production the dashboards read the Silver table (partitioned by
processing_date, so "today" reads one partition plus the id column of the
rest) and the stored Gold tables (partitioned by hour, so the last-24-hours
panels read about a day of partitions).  Each function returns a lazy
DataFrame; nothing is recomputed from raw history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.clock import AsOf
from feedloom.operators import cleaning, gold, reports
from feedloom.plans import jobs
from feedloom.session import configure, work_dir
from feedloom.sources import gold_versions, stores, tables

MEASURES = (
    "tweet_count", "usage_count", "count", "avg_engagement", "total_mentions", "total_tweets", "overall_sentiment",
    "overall_engagement",
)


def read_gold_table(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """A published Gold table; the bucket folders give the hour or day column."""
    return spark.read.parquet(f"{gold_versions.published_folder(spark, gold_root)}/{name}")


def stored_dashboards(
    spark: SparkSession, silver_path: str, gold_root: str, as_of: AsOf = None, cache_today: bool = True
) -> dict[str, DataFrame]:
    """Every dashboard panel over the stored Silver and Gold tables.

    Seven panels read the same day of posts, so by default that day is cached
    once (it is one partition of Silver) and the panels share it; call
    ``unpersist`` on any panel's source to release it.
    """
    today = cleaning.todays_posts(stores.read_silver(spark, silver_path), as_of)
    if cache_today:
        today = today.cache()
    hashtags = gold.popular_hashtags_view(read_gold_table(spark, gold_root, "popular_hashtags_by_hour"))
    languages = gold.language_metrics_view(read_gold_table(spark, gold_root, "tweet_metrics_by_language"))
    return {
        "volume_by_hour_of_day": reports.volume_by_hour_of_day(today),
        "top_hashtags_today": reports.top_hashtags(today),
        "regional_activity_today": reports.regional_activity(today),
        "sentiment_distribution_today": reports.sentiment_distribution(today),
        "top_users_by_engagement": reports.top_users_by_engagement(today),
        "engagement_by_influence": reports.engagement_by_influence(today),
        "tweet_type_distribution": reports.tweet_type_distribution(today),
        "trending_hashtags_24h": reports.trending_hashtags_24h(hashtags, as_of),
        "language_performance_24h": reports.language_performance_24h(languages, as_of),
        "hourly_trending_hashtags": reports.hourly_trending_hashtags(hashtags, as_of),
    }


def dashboard_values(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store Silver (each post once) and Gold, then list every panel's measures from the stored tables.

    One row per panel row and measure, with up to three labels as text.
    """
    configure(spark)
    silver, gold_root = f"{work_dir(spark, 'silver')}/silver", work_dir(spark, "gold")
    stores.append_silver(cleaning.silver_posts(tables.silver_tweets(spark, data_dir)), silver)
    jobs.refresh_gold(stores.read_silver(spark, silver), gold_root)

    def listed(name: str, panel: DataFrame) -> DataFrame:
        labels = [F.col(c).cast("string") for c in panel.columns if c not in MEASURES]
        labels += [F.lit(None).cast("string")] * (3 - len(labels))
        values = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in panel.columns if c in MEASURES]
        named = [x.alias(f"label_{i}") for i, x in enumerate(labels, 1)]
        return panel.select(F.lit(name).alias("panel"), *named, F.inline(F.array(*values)))

    panels = stored_dashboards(spark, silver, gold_root, as_of)
    return reduce(DataFrame.unionByName, (listed(n, p) for n, p in panels.items()))
