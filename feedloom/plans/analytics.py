"""Analytics and model jobs over the stored Silver history, as ``(spark, data_dir)`` entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import analytics, audience, cleaning, models, monitoring, payload_fields, profiles
from feedloom.session import checkpoint_root, configure, work_dir
from feedloom.sources import tables


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return cleaning.silver_posts(tables.silver_tweets(spark, data_dir))


def approx_unique_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_unique_users_hourly(_posts(spark, data_dir))


def approx_top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_hashtags_daily(_posts(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_engagement_quantiles(_posts(spark, data_dir))


def hashtag_trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hashtag_trend_growth(_posts(spark, data_dir))


def language_volume_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.language_volume_moving_average(_posts(spark, data_dir))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.author_profile_history(_posts(spark, data_dir))


def _layers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    configure(spark)
    return tables.tweet_messages(spark, data_dir), tables.bronze_objects(spark, data_dir), tables.silver_tweets(spark, data_dir)


def post_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.post_lineage(*_layers(spark, data_dir))


def layer_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.layer_health_hourly(*_layers(spark, data_dir))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return analytics.reply_thread_roots(_posts(spark, data_dir))


def user_interaction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return analytics.user_interaction_rank(_posts(spark, data_dir))


def sentiment_classifier(
    spark: SparkSession, data_dir: str, train_before: str = "2026-12-15", model_path: str | None = None
) -> DataFrame:
    """Fit the text classifier on posts created before ``train_before``, save it, and label the later posts."""
    posts = models.labelled_posts(_posts(spark, data_dir))
    cut = F.lit(train_before).cast("timestamp")
    model = models.fit_sentiment(posts.where(F.col("created_at") < cut))
    path = model_path or f"{work_dir(spark, 'sentiment-model')}/model"
    model.write().overwrite().save(path)
    saved = models.PipelineModel.load(path)
    return models.predict_sentiment(saved, posts.where(F.col("created_at") >= cut))


def volume_forecast_hourly(spark: SparkSession, data_dir: str, cutoff: str = "2026-12-22 00:00:00") -> DataFrame:
    return models.forecast_hourly(_posts(spark, data_dir), cutoff)


def content_topic_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return models.content_topic_clusters(_posts(spark, data_dir), k)


def post_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.post_spread(_posts(spark, data_dir))


def author_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.author_cohorts(_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.hashtag_pairs(_posts(spark, data_dir))


def metric_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return audience.metric_revisions(tables.silver_tweets(spark, data_dir))


def engagement_prediction(spark: SparkSession, data_dir: str, train_before: str = "2026-12-15") -> DataFrame:
    return models.predict_engagement(_posts(spark, data_dir), train_before)


def bronze_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return payload_fields.payload_fields(tables.bronze_objects(spark, data_dir))
