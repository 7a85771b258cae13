"""Read-only jobs over the raw layer tables stored under one folder.

Each function takes ``(spark, data_dir)`` plus optional parameters, reads the
tables it needs from ``data_dir`` and returns a lazy DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.clock import AsOf, as_of_column
from feedloom.operators import cleaning, gold, ingest, reports
from feedloom.session import configure
from feedloom.sources import tables


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return cleaning.silver_posts(tables.silver_tweets(spark, data_dir))


def _today(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    configure(spark)
    return cleaning.todays_posts(tables.silver_tweets(spark, data_dir), as_of)


def _last_day(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    """Posts created from 24 hours before ``as_of`` on; copies of a post agree, so the filter can go first."""
    configure(spark)
    recent = F.col("created_at") >= as_of_column(as_of) - F.expr("INTERVAL 24 HOURS")
    return cleaning.silver_posts(tables.silver_tweets(spark, data_dir).where(recent))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.tweet_messages(spark, data_dir)


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.bronze_objects(spark, data_dir)


# --- Dashboards over today's posts -------------------------------------------------


def top_hashtags_today(spark: SparkSession, data_dir: str, as_of: AsOf = None, k: int = 10) -> DataFrame:
    return reports.top_hashtags(_today(spark, data_dir, as_of), k)


def regional_activity_today(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.regional_activity(_today(spark, data_dir, as_of))


def sentiment_distribution_today(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.sentiment_distribution(_today(spark, data_dir, as_of))


def top_users_by_engagement(spark: SparkSession, data_dir: str, as_of: AsOf = None, k: int = 20) -> DataFrame:
    return reports.top_users_by_engagement(_today(spark, data_dir, as_of), k)


def engagement_by_influence(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.engagement_by_influence(_today(spark, data_dir, as_of))


def tweet_type_distribution(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.tweet_type_distribution(_today(spark, data_dir, as_of))


def volume_by_hour_of_day(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.volume_by_hour_of_day(_today(spark, data_dir, as_of))


# --- Dashboards over the hourly Gold views -----------------------------------------


def trending_hashtags_24h(spark: SparkSession, data_dir: str, as_of: AsOf = None, k: int = 15) -> DataFrame:
    return reports.trending_hashtags_24h(gold.popular_hashtags_view(gold.popular_hashtags_by_hour(_last_day(spark, data_dir, as_of))), as_of, k)


def language_performance_24h(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.language_performance_24h(gold.language_metrics_view(gold.tweet_metrics_by_language(_last_day(spark, data_dir, as_of))), as_of)


def hourly_trending_hashtags(spark: SparkSession, data_dir: str, as_of: AsOf = None, k: int = 5) -> DataFrame:
    return reports.hourly_trending_hashtags(gold.popular_hashtags_view(gold.popular_hashtags_by_hour(_last_day(spark, data_dir, as_of))), as_of, k)


# --- Gold tables and ranking views -------------------------------------------------


def popular_hashtags_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.popular_hashtags_by_hour(_posts(spark, data_dir))


def active_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.active_users_by_day(_posts(spark, data_dir))


def tweet_volume_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.tweet_volume_by_region(_posts(spark, data_dir))


def tweet_metrics_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.tweet_metrics_by_language(_posts(spark, data_dir))


def hourly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hourly_activity_summary(_posts(spark, data_dir))


def hashtag_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hashtag_counts_hourly(_posts(spark, data_dir))


def user_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.user_counts_daily(_posts(spark, data_dir))


def region_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.region_counts_hourly(_posts(spark, data_dir))


def language_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.language_stats_hourly(_posts(spark, data_dir))


def popular_hashtags_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.popular_hashtags_view(popular_hashtags_by_hour(spark, data_dir))


def active_users_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.active_users_view(active_users_by_day(spark, data_dir))


def regional_activity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.regional_activity_view(tweet_volume_by_region(spark, data_dir))


def language_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.language_metrics_view(tweet_metrics_by_language(spark, data_dir))


# --- Sample queries ----------------------------------------------------------------


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    names = [tables.TOPIC_TABLE, tables.BRONZE_TABLE, tables.SILVER_TABLE]
    return reports.table_count({n: tables.read_table(spark, data_dir, n) for n in names})


def bronze_preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` objects with the smallest keys; only those bodies are parsed."""
    first = _objects(spark, data_dir).select("object_key", "body").orderBy("object_key").limit(k)
    cast = cleaning.cast_payload(first, keep=["object_key"])
    return cast.select("object_key", "tweet_id", "text", "created_at", "hashtags")


def sentiment_distribution_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_distribution(_posts(spark, data_dir))


def top_engaging_tweets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_engaging_tweets(_posts(spark, data_dir), k)


def hashtags_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hashtags_by_engagement(popular_hashtags_by_hour(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_totals(tweet_volume_by_region(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_activity(active_users_by_day(spark, data_dir))


def language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.language_totals(tweet_metrics_by_language(spark, data_dir))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.layer_counts(
        _objects(spark, data_dir), tables.silver_tweets(spark, data_dir), popular_hashtags_by_hour(spark, data_dir)
    )


# --- Silver: per-row derived columns and the post view -----------------------------


def _stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return cleaning.with_derived(tables.silver_tweets(spark, data_dir))


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_rows(spark, data_dir).select("tweet_id", "processed_at", "text_length")


def sentiment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_rows(spark, data_dir).select("tweet_id", "processed_at", "sentiment_category")


def total_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_rows(spark, data_dir).select("tweet_id", "processed_at", "total_engagement")


def influence_level(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaning.silver_view(_stored_rows(spark, data_dir))
    return rows.select("tweet_id", "processed_at", "influence_level")


def engagement_level(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaning.silver_view(_stored_rows(spark, data_dir))
    return rows.select("tweet_id", "processed_at", "engagement_level")


def silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    view = cleaning.silver_view(_posts(spark, data_dir))
    return view.select(
        "tweet_id",
        "processing_date",
        "text_length",
        "sentiment_category",
        "total_engagement",
        "influence_level",
        "engagement_level",
    )


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.explode_hashtags(_posts(spark, data_dir), keep=["tweet_id"])


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.silver_tweets(spark, data_dir).select("tweet_id", "processed_at", "processing_date")


# --- Bronze objects to Silver rows ---------------------------------------------------


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    cast = cleaning.cast_payload(_objects(spark, data_dir), keep=["object_key"])
    return cast.select(
        "object_key", "tweet_id", "created_at", "like_count", "engagement_score", "sentiment_score", "is_quote"
    )


def flatten_author(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = _objects(spark, data_dir)
    return objects.select("object_key", *cleaning.author_fields(cleaning.parse_payload(F.col("body"))))


def flatten_references(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = _objects(spark, data_dir)
    return objects.select("object_key", *cleaning.reference_fields(cleaning.parse_payload(F.col("body"))))


def stamp_processing(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    stamped = cleaning.stamp_processing(_objects(spark, data_dir).select("object_key"), as_of)
    return stamped.select("object_key", "processed_at", "processing_date")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.silver_candidates(_objects(spark, data_dir))
    return kept.select("object_key", "tweet_id", "created_at")


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivor per tweet_id among the Bronze candidates, with the number of candidates sharing the id.

    Both sides are one row per id before they meet: the copy count is a
    partially aggregated count and the survivor a group-limited window, so an
    id repeated across a large share of the objects never lands in one task.
    """
    candidates = cleaning.silver_candidates(_objects(spark, data_dir))
    copies = candidates.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("copies"))
    survivors = cleaning.dedup_by_id(candidates).select("tweet_id", "object_key")
    return survivors.join(copies, "tweet_id").select("tweet_id", "object_key", "copies")


def silver_table(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    rows = cleaning.silver_table(_objects(spark, data_dir), as_of)
    return rows.select(
        "tweet_id",
        "created_at",
        "user_id",
        "hashtags",
        "text_length",
        "sentiment_category",
        "total_engagement",
        "processing_date",
    )


# --- Topic records ---------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.decode_messages(_messages(spark, data_dir)).drop("arrived_at")


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_messages(_messages(spark, data_dir)).select(*ingest.RECORD_ID, "status", "reason")


def partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ingest.with_routing(ingest.accepted(_messages(spark, data_dir)))
    return r.select(*ingest.RECORD_ID, "date", "used_fallback")


def landing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.routed(_messages(spark, data_dir)).select(*ingest.RECORD_ID, "object_key")


def bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ingest.bronze_table(_messages(spark, data_dir))
    return rows.select(
        *ingest.RECORD_ID, "tweet_id", "created_at", "like_count", "user_id", "ingested_at", "partition_date"
    )


def bronze_view(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ingest.bronze_view(_messages(spark, data_dir))
    return rows.select(
        *ingest.RECORD_ID, "partition_date", "text_length", "sentiment_category", "total_engagement"
    )


def late_arrival_routing(spark: SparkSession, data_dir: str, min_hours: float = 24.0) -> DataFrame:
    return ingest.late_arrivals(_messages(spark, data_dir), min_hours)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic records per UTC arrival day and reason: what the feed drops and why."""
    rejects = ingest.rejected(_messages(spark, data_dir))
    return rejects.groupBy(F.to_date("arrived_at").alias("arrival_date"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )
