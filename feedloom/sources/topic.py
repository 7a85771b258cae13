"""The post topic: read it as a stream or a batch, and publish rows to it as keyed JSON.

A Kafka topic is read with Spark's ``kafka`` source when that package is on
the cluster; without it, a folder of Parquet files with the same record
columns stands in for the topic (one file per arrival batch).  Both give the
record columns ``msg_key``, ``msg_value``, ``topic``, ``kafka_partition``,
``msg_offset`` and ``arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.schemas import MESSAGE_SCHEMA


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
    )


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    file_glob: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_records_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest record.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` …) the
    Kafka source is used, starting from the earliest offsets and taking at
    most ``max_records_per_trigger`` records per micro-batch when set.
    Otherwise the Parquet files under ``path`` (optionally narrowed by
    ``file_glob``) are the topic, read in arrival order of the files.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return _kafka_records(reader.load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def to_keyed_json(rows: DataFrame, key: str = "tweet_id") -> DataFrame:
    """Records keyed by ``key`` as UTF-8 bytes, with the whole row as a UTF-8 JSON object.

    NULL values are written as JSON null, so every column name is present;
    timestamps are ISO 8601 UTC text and dates ``yyyy-MM-dd``.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in rows.columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"},
    )
    return rows.select(F.encode(F.col(key), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


# Producer settings: wait for every in-sync replica and retry a failed send three times.
PRODUCER_DEFAULTS = {"kafka.acks": "all", "kafka.retries": "3"}


def publish(records: DataFrame, *, path: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Write keyed records to a Kafka topic, or to a keyed Parquet sink at ``path``."""
    if kafka_options is not None:
        writer = records.write.format("kafka")
        for k, v in {**PRODUCER_DEFAULTS, **kafka_options}.items():
            writer = writer.option(k, v)
        writer.save()
        return
    records.write.mode("append").parquet(path)
