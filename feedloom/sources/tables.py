"""Readers for the raw layer tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_TABLE = "tweet_messages"
BRONZE_TABLE = "bronze_objects"
SILVER_TABLE = "silver_tweets"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tweet_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post topic as stored records (key and value bytes, partition, offset, arrival time)."""
    return read_table(spark, data_dir, TOPIC_TABLE)


def bronze_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Bronze objects: object key, JSON body, size and write time."""
    return read_table(spark, data_dir, BRONZE_TABLE)


def silver_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored Silver history, every appended copy included."""
    return read_table(spark, data_dir, SILVER_TABLE)
