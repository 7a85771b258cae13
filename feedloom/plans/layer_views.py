"""Lasting SQL views under their layer's name, so that every layer is found again in later sessions.

The views are stored in the catalog and read the layers' own files: typed Bronze
rows, the Silver history and a published version of Gold. Creating them again
replaces the views and nothing else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import derived
from feedloom.operators import cleaning, ingest
from feedloom.plans import jobs
from feedloom.schemas import CORE_COLUMNS
from feedloom.session import configure, work_dir
from feedloom.sources import gold_versions, tables

CORE = ", ".join(CORE_COLUMNS)

DERIVED_SQL = f"""char_length(text) AS text_length,
    CASE WHEN sentiment_score > {derived.SENTIMENT_POSITIVE_ABOVE}D THEN 'positive'
        WHEN sentiment_score < {derived.SENTIMENT_NEGATIVE_BELOW}D THEN 'negative' ELSE 'neutral' END AS sentiment_category,
    try_add(try_add(try_add(retweet_count, like_count), reply_count), quote_count) AS total_engagement"""

BRONZE_TWEETS_SQL = f"SELECT {CORE}, ingested_at, partition_date, {DERIVED_SQL} FROM {{table}}"

SILVER_TWEETS_SQL = f"""
SELECT {CORE}, text_length, sentiment_category, total_engagement, processed_at, processing_date,
    CASE WHEN followers_count >= {derived.HIGH_INFLUENCE_FROM} THEN 'High Influence'
        WHEN followers_count >= {derived.MEDIUM_INFLUENCE_FROM} THEN 'Medium Influence' ELSE 'Low Influence' END AS influence_level,
    CASE WHEN total_engagement > {derived.VIRAL_ABOVE} THEN 'Viral'
        WHEN total_engagement > {derived.POPULAR_ABOVE} THEN 'Popular' ELSE 'Regular' END AS engagement_level
FROM (
    SELECT *, {DERIVED_SQL}, row_number() OVER (PARTITION BY tweet_id ORDER BY processed_at) AS copy FROM {{table}}
) WHERE copy = 1"""

POPULAR_HASHTAGS_SQL = """
SELECT hour, hashtag, tweet_count, unique_mentions, avg_sentiment, total_engagement,
    row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, hashtag ASC NULLS LAST) AS rank_in_hour
FROM {table}"""

# Authors are ranked within groups of equal post count and first id characters; the sizes of earlier groups are added.
ACTIVE_USERS_SQL = """
WITH authors AS (SELECT *, substring(user_id, 1, 3) AS start FROM {table}),
sizes AS (SELECT day, tweets_count, start, count(*) AS size FROM authors GROUP BY day, tweets_count, start),
earlier AS (
    SELECT day AS d, tweets_count AS n, start AS s, coalesce(sum(size) OVER (
        PARTITION BY day ORDER BY tweets_count DESC, start ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM sizes
)
SELECT day, user_id, username, tweets_count, followers_count, total_engagement, avg_sentiment, CAST(before + row_number() OVER (
    PARTITION BY day, tweets_count, start ORDER BY user_id ASC NULLS LAST, username ASC NULLS LAST) AS int) AS rank_in_day
FROM authors JOIN earlier ON day <=> d AND tweets_count <=> n AND start <=> s"""

REGIONAL_ACTIVITY_SQL = """
SELECT hour, region, language, tweet_count, unique_users, avg_sentiment, row_number() OVER (
    PARTITION BY hour ORDER BY tweet_count DESC, region ASC NULLS LAST, language ASC NULLS LAST) AS rank_in_hour
FROM {table}"""

LANGUAGE_METRICS_SQL = """
SELECT hour, language, tweet_count, avg_tweet_length, avg_sentiment, avg_engagement, unique_users,
    row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, language ASC NULLS LAST) AS rank_in_hour
FROM {table}"""

GOLD_VIEWS = {
    "popular_hashtags_view": ("popular_hashtags_by_hour", POPULAR_HASHTAGS_SQL),
    "active_users_view": ("active_users_by_day", ACTIVE_USERS_SQL),
    "regional_activity_view": ("tweet_volume_by_region", REGIONAL_ACTIVITY_SQL),
    "language_metrics_view": ("tweet_metrics_by_language", LANGUAGE_METRICS_SQL),
}


def create_layer_views(spark: SparkSession, bronze_path: str, silver_path: str, gold_folder: str) -> list[str]:
    """Create or replace the six layer views over stored Parquet files; returns their qualified names.

    ``bronze_path`` holds typed Bronze rows, ``silver_path`` the Silver history with its copies,
    and ``gold_folder`` one version of the Gold tables. The namespaces are created if missing.
    """
    views = {
        "bronze.tweets_view": (bronze_path, BRONZE_TWEETS_SQL),
        "silver.tweets_view": (silver_path, SILVER_TWEETS_SQL),
    }
    views |= {f"gold.{name}": (f"{gold_folder}/{table}", sql) for name, (table, sql) in GOLD_VIEWS.items()}
    for name, (path, sql) in views.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql.format(table=f'parquet.`{path}`')}")
    return list(views)


def describe_views(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of each view: its position, the view's rows and how many of them have a value there."""
    described = []
    for name in names:
        layer, view = name.split(".")
        rows = spark.table(name)
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(rows.columns)])
        columns = [
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"c{i}").alias("filled"))
            for i, c in enumerate(rows.columns)
        ]
        one = counts.select(F.explode(F.array(*columns)).alias("c"))
        described.append(one.select(F.lit(layer).alias("layer"), F.lit(view).alias("view_name"), "c.*"))
    return reduce(DataFrame.unionByName, described)


def lasting_layer_views(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store typed Bronze rows and Gold, create the lasting views over all layers and describe their columns."""
    configure(spark)
    root = root or work_dir(spark, "layer-views")
    ingest.bronze_table(tables.tweet_messages(spark, data_dir)).write.parquet(f"{root}/bronze")
    silver = tables.silver_tweets(spark, data_dir)
    jobs.refresh_gold(cleaning.silver_posts(silver), f"{root}/gold")
    folder = gold_versions.published_folder(spark, f"{root}/gold")
    return describe_views(spark, create_layer_views(spark, f"{root}/bronze", tables.table_path(data_dir, tables.SILVER_TABLE), folder))
