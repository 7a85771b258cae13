"""Silver compaction: keep each stored post once, removing the copies that reruns left behind."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.cleaning import keep_first
from feedloom.sources.stores import SILVER_PARTITION


def _stored_as() -> Column:
    return F.struct("processed_at", SILVER_PARTITION)


def surplus_copies(silver: DataFrame) -> DataFrame:
    """Per ``tweet_id`` with copies: where the earliest one is, which stays, and how many others there are."""
    copies = (F.count(F.lit(1)) - 1).alias("copies_removed")
    return silver.groupBy("tweet_id").agg(F.min(_stored_as()).alias("first"), copies).where("copies_removed > 0")


def compact_silver(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Keep the earliest processed row of each post in the catalog table ``table``, partitioned by processing date.

    Only partitions that hold removable copies are written anew, each below
    ``folder``; the table then reads them from there, one partition after the other,
    and drops partitions that held nothing but copies. The earliest row of a post
    always stays in its own partition, so a run that breaks off loses no post, and
    the next one does the rest. Returns the ids whose copies were removed with
    their number. Replaced files stay where they are until their owner removes them, so
    the partitions must not be discovered from the table's folder again.
    """
    silver = spark.table(table)
    surplus = surplus_copies(silver).checkpoint()
    if surplus.isEmpty():
        return surplus.select("tweet_id", "copies_removed")
    held = silver.join(surplus, "tweet_id").groupBy("tweet_id", "first", _stored_as().alias("own")).count()
    removable = held.where((F.col("own") > F.col("first")) | (F.col("count") > 1))
    days = [r[0] for r in removable.select(f"own.{SILVER_PARTITION}").distinct().collect()]
    rows = silver.where(F.col(SILVER_PARTITION).isin(days)).join(surplus.select("tweet_id", "first"), "tweet_id", "left")
    rows = rows.where(F.col("first").isNull() | (_stored_as() == F.col("first")))
    once = keep_first(rows, ["tweet_id"], [F.col("processed_at").asc()]).select(*silver.columns)
    path = f"{folder.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"
    once.write.partitionBy(SILVER_PARTITION).parquet(path)
    kept = {r[0] for r in spark.read.schema(silver.schema).parquet(path).select(SILVER_PARTITION).distinct().collect()}
    for day in sorted(days, key=lambda d: d not in kept):
        part = f"PARTITION ({SILVER_PARTITION} = '{day}')"
        if day in kept:
            spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{path}/{SILVER_PARTITION}={day}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP {part}")
    spark.catalog.refreshTable(table)
    return surplus.select("tweet_id", "copies_removed")


def compacted_posts(spark: SparkSession, table: str, removed: DataFrame) -> DataFrame:
    """The rows of a compacted table with the number of copies that each post lost."""
    rows = spark.table(table).join(removed, "tweet_id", "left")
    return rows.select(
        "tweet_id", "created_at", "user_id", "processed_at", SILVER_PARTITION,
        F.coalesce("copies_removed", F.lit(0)).cast("long").alias("copies_removed"),
    )
