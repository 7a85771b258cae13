"""Learned jobs over Silver posts: text sentiment, hourly volume, engagement and topic clusters.

All are Spark ML pipelines or DataFrame plans: features are built by
Spark transformers, models are fitted by distributed estimators, and scoring
is a ``transform`` that runs next to the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.clock import as_of_column
from feedloom.functions.derived import sentiment_category, total_engagement

# --- Sentiment from text ------------------------------------------------------------------


# The text lower-cased and case-folded: upper-casing maps some letters to two
# (ß to SS) or merges forms (final sigma), so those are folded to one spelling;
# the combining dot that lower-casing a dotted capital I leaves is dropped.
CASE_FOLDED_TEXT = (
    "regexp_replace(regexp_replace(regexp_replace(lower(trim(text)), 'ß', 'ss'), 'ς', 'σ'), '\\x{0307}', '')"
)


def _text_features(num_features: int) -> list:
    """Lower-cased words of the trimmed text, hashed and IDF-weighted.

    Lower-casing and trimming first means case and surrounding blanks never
    change a prediction.  Hashing keeps the feature space fixed, so no
    vocabulary has to be collected to the driver.
    """
    return [
        SQLTransformer(statement=f"SELECT *, {CASE_FOLDED_TEXT} AS clean_text FROM __THIS__"),
        RegexTokenizer(inputCol="clean_text", outputCol="words", pattern=r"[\s\p{Punct}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]


def sentiment_pipeline(num_features: int = 1 << 14, reg: float = 0.001, max_iter: int = 50) -> Pipeline:
    """Text features and a multinomial logistic regression over the three sentiment labels."""
    stages = [
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        *_text_features(num_features),
        LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial"),
    ]
    return Pipeline(stages=stages)


def labelled_posts(posts: DataFrame) -> DataFrame:
    """Posts with their sentiment category as the training label."""
    return posts.select("tweet_id", "text", "created_at", sentiment_category(F.col("sentiment_score")).alias("label_text"))


def fit_sentiment(train: DataFrame, **params) -> PipelineModel:
    """Fit the text classifier on labelled posts."""
    return sentiment_pipeline(**params).fit(train)


def predict_sentiment(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Label posts from their text only: tweet_id and predicted_category."""
    indexer = model.stages[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    unlabelled = posts.select("tweet_id", "text").withColumn("label_text", F.lit(None).cast("string"))
    scored = to_label.transform(model.transform(unlabelled))
    return scored.select("tweet_id", "predicted_category")


# --- Hourly volume forecast -------------------------------------------------------------------


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def hour_spine(spark, start, end) -> DataFrame:
    """Every UTC hour in [start, end)."""
    first, last = _ts(start), _ts(end) - dt.timedelta(hours=1)
    return spark.range(1).select(
        F.explode(
            F.sequence(as_of_column(first), as_of_column(last), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour")
    )


def hourly_counts(posts: DataFrame, start, end) -> DataFrame:
    """Posts per UTC hour in [start, end), with hours without posts counted as 0."""
    window = (F.col("created_at") >= as_of_column(_ts(start))) & (F.col("created_at") < as_of_column(_ts(end)))
    counts = posts.where(window).groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spine = hour_spine(posts.sparkSession, start, end)
    return spine.join(counts, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).cast("double").alias("n"))


def _hour_of_week(col: str = "hour"):
    return (F.dayofweek(col) - 1) * 24 + F.hour(col)


def forecast_hourly(
    posts: DataFrame,
    cutoff: str,
    horizon_hours: int = 168,
    fading: float = 0.7,
    profile_weight: float = 0.6,
) -> DataFrame:
    """Forecast posts per hour for ``horizon_hours`` after ``cutoff`` from the hours before it.

    The forecast of an hour is its hour-of-week profile times the recent
    level.  The profile averages the same hour of the week over all weeks
    before ``cutoff``, each counting ``fading`` times as much as the next,
    blended with the hour-of-day mean so that one noisy week does not dominate;
    the level is the ratio of the last week's volume to the profile's.
    """
    end = _ts(cutoff)
    before = posts.where(F.col("created_at") < as_of_column(end))
    weeks = before.agg(F.ceil((F.datediff(as_of_column(end), F.min("created_at")) + 1) / 7)).first()[0] or 1
    start = end - dt.timedelta(weeks=int(weeks))
    history = hourly_counts(posts, start, end).withColumns(
        {
            "how": _hour_of_week(),
            "hod": F.hour("hour"),
            "last_week": F.col("hour") >= as_of_column(end - dt.timedelta(weeks=1)),
            "w": F.pow(F.lit(fading), F.floor((F.unix_timestamp(as_of_column(end)) - F.unix_timestamp("hour") - 1) / (7 * 86400))),
        }
    )
    history = history.persist()  # one row per hour
    by_how = history.groupBy("how").agg((F.sum(F.col("n") * F.col("w")) / F.sum("w")).alias("how_mean"), F.first("hod").alias("hod"))
    by_hod = history.groupBy("hod").agg((F.sum(F.col("n") * F.col("w")) / F.sum("w")).alias("hod_mean"))
    profile = by_how.join(by_hod, "hod").select(
        "how",
        (F.lit(profile_weight) * F.col("how_mean") + F.lit(1.0 - profile_weight) * F.col("hod_mean")).alias("base"),
    )
    week_total = history.agg(F.sum(F.when(F.col("last_week"), F.col("n")))).first()[0] or 0.0
    profile_total = profile.agg(F.sum("base")).first()[0] or 0.0
    level = week_total / profile_total if profile_total > 0 else 1.0
    future = hour_spine(posts.sparkSession, end, end + dt.timedelta(hours=horizon_hours)).withColumn(
        "how", _hour_of_week()
    )
    return future.join(profile, "how", "left").select(
        "hour", F.greatest(F.lit(0.0), F.coalesce(F.col("base") * F.lit(level), F.lit(0.0))).alias("forecast")
    )


# --- Engagement ------------------------------------------------------------------------------


def known_when_published(posts: DataFrame) -> DataFrame:
    """What is known about a post and its author at the moment of publishing, as numbers, beside its engagement."""
    size = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("double")
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return posts.select(
        "tweet_id",
        "created_at",
        total_engagement(*(F.col(f"{c}_count") for c in ("retweet", "like", "reply", "quote"))).alias("total_engagement"),
        F.coalesce("tweet_type", F.lit("unknown")).alias("tweet_type"),
        F.coalesce(F.lower(F.trim("language")), F.lit("unknown")).alias("language"),
        F.log1p(F.greatest(number("followers_count"), F.lit(0.0))).alias("followers"),
        F.log1p(F.greatest(number("following_count"), F.lit(0.0))).alias("following"),
        number("verified").alias("verified"),
        number("has_media").alias("has_media"),
        number("has_url").alias("has_url"),
        number("sentiment_score").alias("sentiment"),
        F.length("text").cast("double").alias("characters"),
        size("hashtags").alias("tags"),
        size("mentions").alias("names"),
        F.hour("created_at").cast("double").alias("hour"),
        F.dayofweek("created_at").cast("double").alias("weekday"),
    )


def engagement_pipeline(trees: int = 30, seed: int = 7) -> Pipeline:
    """Boosted trees that predict the logarithm of a post's engagement."""
    kinds = ["tweet_type", "language"]
    numbers = ["followers", "following", "verified", "has_media", "has_url", "sentiment", "characters", "tags", "names", "hour", "weekday"]
    codes = [f"{c}_code" for c in kinds]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=kinds, outputCols=codes, handleInvalid="keep"),
            VectorAssembler(inputCols=[*codes, *numbers], outputCol="features"),
            GBTRegressor(
                labelCol="log_engagement", maxIter=trees, maxDepth=3, maxBins=256, minInstancesPerNode=40, subsamplingRate=0.7, seed=seed
            ),
        ]
    )


def predict_engagement(posts: DataFrame, train_before: str) -> DataFrame:
    """Learn from posts created before ``train_before`` and predict the engagement of the later ones.

    Returns ``tweet_id``, ``created_at``, ``predicted_engagement`` and the actual ``total_engagement``.
    """
    known = known_when_published(posts).withColumn("log_engagement", F.log1p(F.greatest("total_engagement", F.lit(0)).cast("double")))
    known = known.persist()
    before = F.col("created_at") < as_of_column(train_before)
    model = engagement_pipeline().fit(known.where(before & F.col("total_engagement").isNotNull()))
    known.unpersist()
    predicted = F.expm1(F.greatest("prediction", F.lit(0.0))).alias("predicted_engagement")
    return model.transform(known.where(~before)).select("tweet_id", "created_at", predicted, "total_engagement")


# --- Content topics ---------------------------------------------------------------------------


def topic_pipeline(k: int = 8, columns: int = 4096, seed: int = 7) -> Pipeline:
    """Words of the text plus the post's tags (lower-cased, without '#'), TF-IDF, unit length, k-means.

    Every word counts: words are hashed into ``columns``, which bounds the cluster centres.
    """
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=(
                    "SELECT *, concat_ws(' ', lower(trim(text)), "
                    "concat_ws(' ', transform(coalesce(hashtags, array()), t -> lower(regexp_replace(t, '^#', ''))))) "
                    "AS topic_text FROM __THIS__"
                )
            ),
            RegexTokenizer(inputCol="topic_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=columns),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(k=k, seed=seed, maxIter=30),
        ]
    )


def content_topic_clusters(posts: DataFrame, k: int = 8, top_terms: int = 8) -> DataFrame:
    """Assign each post to a content topic; each topic is described by its heaviest terms.

    A term weighs as much as the topic's posts with it, times its inverse document frequency.
    """
    model = topic_pipeline(k).fit(posts)
    assigned = model.transform(posts).select("tweet_id", F.col("prediction").cast("int").alias("topic_id"), "tokens")
    held = assigned.select("topic_id", F.explode(F.array_distinct("tokens")).alias("term")).groupBy("topic_id", "term").count()
    frequency = F.sum("count").over(Window.partitionBy("term"))
    weight = F.col("count") * F.log((F.lit(model.stages[3].numDocs) + 1) / (frequency + 1))
    place = F.row_number().over(Window.partitionBy("topic_id").orderBy(F.desc("weight"), "term"))
    best = held.withColumn("weight", weight).withColumn("place", place).where(F.col("place") <= top_terms)
    labels = best.groupBy("topic_id").agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("topic_terms"))
    described = assigned.join(F.broadcast(labels), "topic_id", "left")
    return described.select("tweet_id", "topic_id", F.coalesce("topic_terms", F.array().cast("array<string>")).alias("topic_terms"))
