"""Backfill: put posts that got lost between the topic, Bronze and Silver back into the layers that lack them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.clock import AsOf, as_of_column
from feedloom.functions.json_fields import json_string
from feedloom.operators import cleaning, ingest
from feedloom.plans import jobs
from feedloom.session import checkpoint_root, configure
from feedloom.sources import bronze, stores


def object_id() -> Column:
    """The post id in an object's body, when it is a JSON string."""
    return json_string(cleaning.parse_payload(F.col("body"))["tweet_id"])


def lost_records(messages: DataFrame, objects: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Accepted topic records whose post id no Bronze object has, as objects under their landing key.

    Every such record is kept, re-sent ones included. Records without a textual id are left out.
    """
    held = objects.select(object_id().alias("tweet_id")).where("tweet_id is not null")
    records = ingest.routed(messages).where("tweet_id is not null")
    return records.join(held, "tweet_id", "left_anti").select(
        "tweet_id", "object_key", F.col("value").alias("body"), as_of_column(as_of).alias("last_modified")
    )


def backfill_layers(
    spark: SparkSession, messages: DataFrame, bronze_path: str, silver_path: str, gold_root: str, as_of: AsOf = None
) -> DataFrame:
    """Land what Bronze lacks, append what Silver lacks, rebuild Gold, and report each post that was missing.

    ``bronze_path`` holds packed objects (:func:`feedloom.sources.bronze.packed_objects`).
    Objects and rows that are stored already never change. Only the bodies of posts that
    Silver lacks are cleaned. One row per post id: ``landed``, its records put into Bronze;
    ``silver_state``, 'present', 'added' or 'unusable' (no object has an id, a text and a
    creation time); ``created_at`` and ``user_id`` of the added row. A second run changes
    nothing and reports only unusable posts. Gold is rebuilt in any case, so a run that
    broke off after its append is made good by the next one.
    """
    configure(spark)
    checkpoint_root(spark)
    lost = lost_records(messages, bronze.read_packed(spark, bronze_path), as_of).checkpoint()
    bronze.append_packed(lost, bronze_path)
    silver = stores.read_silver(spark, silver_path)
    objects = bronze.read_packed(spark, bronze_path).withColumn("tweet_id", object_id()).where("tweet_id is not null")
    lacking = objects.join(silver.select("tweet_id"), "tweet_id", "left_anti").select("tweet_id", "object_key", "body").checkpoint()
    added = jobs.run_daily_batch(spark, lacking.drop("tweet_id"), silver_path, None, as_of=as_of).appended
    jobs.refresh_gold(cleaning.silver_posts(stores.read_silver(spark, silver_path)), gold_root)

    landed = lost.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("landed"))
    missing = lacking.select("tweet_id", F.lit(True).alias("lacking")).distinct()
    rows = added.select("tweet_id", "created_at", "user_id", F.lit(True).alias("added"))
    state = F.when(F.col("lacking").isNull(), "present").when(F.col("added"), "added").otherwise("unusable")
    return landed.join(missing, "tweet_id", "full").join(rows, "tweet_id", "left").select(
        "tweet_id",
        F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
        state.alias("silver_state"),
        "created_at",
        "user_id",
    )
