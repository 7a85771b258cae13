"""Watching the layers: where each post got to, and how each layer does by the hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_fields import iso_timestamp, json_string
from feedloom.operators import cleaning, ingest

LAYERS = ("topic", "bronze", "silver")


def post_lineage(messages: DataFrame, objects: DataFrame, silver: DataFrame) -> DataFrame:
    """How often each post id occurs in the topic, Bronze and Silver, and when it first reached each.

    ``last_layer`` is the furthest layer that holds the post, so lost posts show.
    Records and objects whose payload has no textual id are left out. Counts are
    combined in each task before the shuffle, so an id that is sent over and over is one row.
    """
    object_id = json_string(cleaning.parse_payload(F.col("body"))["tweet_id"])
    seen = {
        "topic": ingest.with_routing(ingest.accepted(messages)).select("tweet_id", F.col("arrived_at").alias("at")),
        "bronze": objects.select(object_id.alias("tweet_id"), F.col("last_modified").alias("at")),
        "silver": silver.select("tweet_id", F.col("processed_at").alias("at")),
    }
    every = reduce(DataFrame.unionByName, [df.withColumn("layer", F.lit(name)) for name, df in seen.items()])
    times = {"topic": "first_arrived", "bronze": "first_landed", "silver": "first_processed"}
    counts = [F.count_if(F.col("layer") == name).alias(f"{name}_count") for name in LAYERS]
    firsts = [F.min(F.when(F.col("layer") == name, F.col("at"))).alias(times[name]) for name in LAYERS]
    last = F.when(F.col("silver_count") > 0, "silver").when(F.col("bronze_count") > 0, "bronze").otherwise("topic")
    posts = every.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(*counts, *firsts)
    return posts.withColumn("last_layer", last)


def layer_health_hourly(messages: DataFrame, objects: DataFrame, silver: DataFrame) -> DataFrame:
    """Per layer and UTC hour of intake: rows, bytes, faulty rows, and the delay since posts were created.

    Faulty are rejected records in the topic and objects without id, text or creation
    time in Bronze; Silver holds cleaned rows only. Rows without a usable creation time have no delay.
    """
    checked = ingest.validate_messages(messages)
    good = F.col("status") == "accepted"
    cast = cleaning.cast_payload(objects, keep=["last_modified", "size_bytes"])
    complete = F.col("tweet_id").isNotNull() & F.col("text").isNotNull() & F.col("created_at").isNotNull()

    def intake(df: DataFrame, layer: str, at: str, size: Column, faulty: Column, created: Column) -> DataFrame:
        delay = (F.unix_micros(at) - F.unix_micros(created)) / F.lit(1e6)
        return df.select(
            F.lit(layer).alias("layer"),
            F.date_trunc("hour", at).alias("hour"),
            size.cast("bigint").alias("size"),
            faulty.alias("faulty"),
            delay.alias("delay"),
        )

    created = F.when(good, iso_timestamp(cleaning.parse_payload(F.col("value"))["created_at"]))
    layers = [
        intake(checked, "topic", "arrived_at", F.coalesce(F.octet_length("msg_value"), F.lit(0)), ~good, created),
        intake(cast, "bronze", "last_modified", F.col("size_bytes"), ~complete, F.col("created_at")),
        intake(silver, "silver", "processed_at", F.lit(None), F.lit(False), F.col("created_at")),
    ]
    return (
        reduce(DataFrame.unionByName, layers)
        .groupBy("layer", "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("size").alias("size_bytes"),
            F.count_if("faulty").alias("faulty"),
            F.avg("delay").alias("avg_delay_s"),
            F.max("delay").alias("max_delay_s"),
        )
    )
