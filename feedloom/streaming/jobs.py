"""Structured Streaming jobs over the post topic.

* Bronze landing: each micro-batch is read and parsed once; accepted records
  are dated and landed, rejects go to a quarantine folder. Both are stored
  under the batch's number, and a repeated batch replaces its own files.
* Streaming Silver: each micro-batch keeps the first record per post id and
  drops ids the Silver table already holds, so a replayed batch appends
  nothing twice; the table itself is the de-duplication state.
* Real-time Gold: hourly hashtag counts and sliding language windows are
  stateful aggregations bounded by a 7-day event-time watermark.  Each
  micro-batch's updated rows are written to a change log keyed by batch id,
  and the current table is the latest row per key.  Posts dated after their
  arrival, as by a wrong clock, would move the watermark past all others; they
  are kept apart and counted when a table is read.
* Spike alerts are re-evaluated for the hours each micro-batch touches.

Every job takes the topic location and an output root; checkpoints live
under the root, so rerunning with the same root resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators import cleaning, ingest
from feedloom.schemas import CORE_FIELDS, MESSAGE_SCHEMA
from feedloom.session import configure, work_dir
from feedloom.sources import bronze as bronze_src
from feedloom.sources import tables, topic

TOPIC_FILE = "tweet_messages.parquet"

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# State is kept for a week of event time, longer than any expected delay.
WATERMARK = "7 days"

STREAM_SILVER_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in CORE_FIELDS]
    + [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("processing_date", T.DateType()),
    ]
)


@dataclass
class StreamPaths:
    """Where one pipeline keeps its outputs and checkpoints."""

    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def hashtag_counts(self) -> str:
        return f"{self.root}/gold/hashtag_counts_hourly"

    @property
    def language_windows(self) -> str:
        return f"{self.root}/gold/language_windows"

    @property
    def ahead(self) -> str:
        return f"{self.root}/ahead"

    @property
    def alerts(self) -> str:
        return f"{self.root}/gold/spike_alerts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def run_stream(writer, available_now: bool = True, timeout_s: float | None = None):
    """Start a stream; with ``available_now`` process what is there and stop."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query


# --- Bronze landing ---------------------------------------------------------------------


def landed_records(records: DataFrame) -> DataFrame:
    """Accepted records shaped as Bronze objects, with their record id and routing columns."""
    r = ingest.routed(records)
    return r.select(
        "object_key",
        F.col("value").alias("body"),
        "tweet_id",
        *ingest.RECORD_ID,
        "arrived_at",
        "date",
        "hour",
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    return ingest.rejected(records).select(*ingest.RECORD_ID, "arrived_at", "reason", "value")


def store_batch(rows: DataFrame, path: str, batch_id: int, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under its number; a repeated batch replaces its own files only."""
    writer = rows.write.format(fmt).mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if fmt == "json":
        writer = writer.option("timestampFormat", MICROSECONDS)
    writer.partitionBy(*partition_by).save(f"{path}/batch_id={batch_id}")


def land_batch(checked: DataFrame, paths: StreamPaths, batch_id: int) -> None:
    """Land the accepted ones of validated records as JSON Lines under ``date=…/hour=…`` and quarantine the rest.

    Landed rows are dealt out by date, hour and topic partition: a backlog
    spreads over its hours, while live traffic, which shares one hour, still
    spreads over the topic partitions instead of falling into one task, and
    each folder gets at most one file per topic partition per micro-batch.
    """
    writers = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    landed = landed_records(checked).repartition(writers, "date", "hour", "kafka_partition")
    store_batch(landed, paths.bronze, batch_id, "json", ("date", "hour"))
    store_batch(quarantined_records(checked), paths.quarantine, batch_id, "json")


def start_bronze_ingest(records: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Land the topic in Bronze and set rejected records aside, reading and parsing each record once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.validate_messages(batch).persist()
        try:
            land_batch(checked, paths, batch_id)
        finally:
            checked.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint("bronze"))
    return run_stream(writer, available_now)


def read_bronze_landing(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """What the ingest stream has committed, as stream_ingest rows."""
    back = bronze_src.read_landed(spark, paths.bronze)
    return back.select("tweet_id", "date", "hour", F.col("body").alias("payload"), *ingest.RECORD_ID)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored topic table under ``data_dir``, one file or a folder of files, as a stream from its first record.

    A missing or empty table is an error, as a stream would wait for its files silently.
    """
    path = tables.table_path(data_dir, tables.TOPIC_TABLE)
    files = spark.read.schema(MESSAGE_SCHEMA).parquet(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"no topic files under {path}")
    if len(files) == 1 and files[0].endswith(f"/{TOPIC_FILE}"):
        return topic.read_topic_stream(spark, data_dir, file_glob=TOPIC_FILE)
    return topic.read_topic_stream(spark, path)


def stream_ingest_bronze(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the Bronze ingest stream over the whole topic and return what it landed."""
    configure(spark)
    paths = StreamPaths(root or work_dir(spark, "stream"))
    start_bronze_ingest(topic_records(spark, data_dir), paths)
    return read_bronze_landing(spark, paths)


def in_parts(records: DataFrame, root: str, max_records: int) -> DataFrame:
    """A stored topic as a stream whose micro-batches have at most ``max_records`` records.

    What the topic's files hold by now is cut into files of that size below ``root``,
    which are then read one at a time; a later call with the same root adds what is new.
    """
    parts, spark = f"{root}/parts", records.sparkSession
    cut = records.writeStream.format("parquet").option("maxRecordsPerFile", max_records).option("path", parts)
    run_stream(cut.option("checkpointLocation", f"{root}/_parts_checkpoint"))
    return spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(parts)


def topic_source(spark: SparkSession, data_dir: str, root: str | None = None, max_records: int | None = None) -> DataFrame:
    """Copy the topic, read as a stream from its first record, in the columns in which a broker delivers it.

    At most ``max_records`` records are taken at a time, if given.
    """
    configure(spark)
    root = root or work_dir(spark, "topic-copy")
    broker = {"msg_key": "key", "msg_value": "value", "kafka_partition": "partition", "msg_offset": "offset", "arrived_at": "timestamp"}
    records = topic_records(spark, data_dir)
    if max_records:
        records = in_parts(records, root, max_records)
    records = records.withColumnsRenamed(broker)
    records = records.select("key", "value", "topic", "partition", "offset", "timestamp")
    copy = records.writeStream.format("parquet").option("path", f"{root}/records").option("checkpointLocation", f"{root}/_checkpoint")
    run_stream(copy)
    return spark.read.schema(records.schema).parquet(f"{root}/records")


# --- Streaming Silver -------------------------------------------------------------------


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Create the table folder if it is missing; appending no rows leaves an existing table unchanged."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def stream_post_rows(records: DataFrame) -> DataFrame:
    """Accepted records cast and flattened as Bronze rows that pass require_fields."""
    return cleaning.require_fields(ingest.bronze_table(records))


def stream_order() -> list[Column]:
    """Records in the order in which they arrived."""
    return [F.col("ingested_at").asc_nulls_last(), F.col("kafka_partition").asc(), F.col("msg_offset").asc()]


def append_new_posts(silver_path: str):
    """A foreachBatch function: first record per id in the batch, minus ids already in Silver, appended."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = cleaning.keep_first(batch, ["tweet_id"], stream_order())
        held = spark.read.schema(STREAM_SILVER_SCHEMA).parquet(silver_path).select("tweet_id")
        fresh = first.join(held, "tweet_id", "left_anti")
        out = fresh.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "processing_date": F.to_date(F.current_timestamp())}
        )
        out.select(*STREAM_SILVER_SCHEMA.fieldNames()).write.mode("append").partitionBy("processing_date").parquet(
            silver_path
        )

    return handle


def start_silver_stream(records: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Stream accepted, complete posts into Silver so that each post id lands once."""
    spark = records.sparkSession
    _ensure_table(spark, paths.silver, STREAM_SILVER_SCHEMA, ["processing_date"])
    writer = (
        stream_post_rows(records)
        .writeStream.foreachBatch(append_new_posts(paths.silver))
        .option("checkpointLocation", paths.checkpoint("silver"))
    )
    return run_stream(writer, available_now)


def read_stream_silver(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(STREAM_SILVER_SCHEMA).parquet(paths.silver)


def streaming_silver_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the streaming Silver job over the whole topic; one row per post id with its record id."""
    configure(spark)
    paths = StreamPaths(root or work_dir(spark, "stream"))
    start_silver_stream(topic_records(spark, data_dir), paths)
    return read_stream_silver(spark, paths).select("tweet_id", *ingest.RECORD_ID, "created_at")


# --- Real-time Gold ------------------------------------------------------------------------


#: Posts whose clock can't be right.
AHEAD = "created_at > ingested_at"

#: What tells the rows of the real-time tables apart.
TAG_KEY = ["hour", "hashtag"]
WINDOW_KEY = ["window_start", "window_end", "language"]

AHEAD_SCHEMA = "created_at timestamp, hashtags array<string>, language string"


def silver_post_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The streaming Silver table read as a stream of new posts, without those dated after their arrival."""
    return spark.readStream.schema(STREAM_SILVER_SCHEMA).parquet(paths.silver).where(f"NOT ({AHEAD})")


def start_ahead_stream(spark: SparkSession, paths: StreamPaths, available_now: bool = True):
    """Keep the posts dated after their arrival apart, with what the real-time tables count."""
    posts = spark.readStream.schema(STREAM_SILVER_SCHEMA).parquet(paths.silver).where(AHEAD)
    writer = posts.select("created_at", "hashtags", "language").writeStream.format("parquet").option("path", paths.ahead)
    return run_stream(writer.option("checkpointLocation", paths.checkpoint("ahead")), available_now)


def ahead_posts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(AHEAD_SCHEMA).parquet(paths.ahead)


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per event hour and hashtag."""
    return (
        posts.select(F.window("created_at", "1 hour").alias("w"), F.explode("hashtags").alias("hashtag"))
        .groupBy("w", "hashtag")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
        .select(F.col("w.start").alias("hour"), "hashtag", "tweet_count")
    )


def language_windows(posts: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Posts per language in sliding event-time windows."""
    return (
        posts.groupBy(F.window("created_at", length, slide).alias("w"), "language")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "language", "tweet_count")
    )


def write_changes(path: str, key: list[str], on_batch=None):
    """A foreachBatch function that stores each batch's updated rows under ``batch_id=N``.

    Rewriting a replayed batch replaces its own folder, so the change log is
    exactly once.  ``on_batch(updates, batch_id)`` runs after each write, on the
    stored rows.
    """

    def handle(updates: DataFrame, batch_id: int) -> None:
        store_batch(updates, path, batch_id)
        if on_batch is not None:
            on_batch(updates.sparkSession.read.schema(updates.schema).parquet(f"{path}/batch_id={batch_id}"), batch_id)
        sum_up_changes(updates.sparkSession, path, key, batch_id)

    return handle


def start_change_log(spark: SparkSession, path: str, schema, partition: str = "") -> None:
    """Create an empty change log unless there is one, so that it can be read before the first change.

    ``partition`` names a folder below the batch, for logs that are partitioned further.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1/{partition}")


def latest_rows(changes: DataFrame, key: list[str]) -> DataFrame:
    """The current table of a change log: the row of the latest batch per key."""
    return cleaning.keep_first(changes, key, [F.col("batch_id").desc()]).drop("batch_id")


#: A change log is summed up after so many batches.
SUM_UP_EVERY = 64


def start_summed_log(spark: SparkSession, path: str, schema) -> None:
    """Create an empty change log that :func:`sum_up_changes` keeps short."""
    start_change_log(spark, path, schema)
    start_change_log(spark, f"{path}_summed_up", "up_to long")


def summed_up_to(spark: SparkSession, path: str) -> int:
    """The last batch whose rows the current sum of a change log holds, -1 if there is no sum."""
    last = spark.read.parquet(f"{path}_summed_up").agg(F.max("up_to")).first()[0]
    return -1 if last is None else last


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A change log from its current sum on, which counts as one batch; earlier batches are not read."""
    last, changes = summed_up_to(spark, path), spark.read.parquet(path)
    if last < 0:
        return changes
    whole = spark.read.parquet(f"{path}_sums").where(F.col("batch_id") == last)
    return changes.where(F.col("batch_id") > last).unionByName(whole)


def sum_up_changes(spark: SparkSession, path: str, key: list[str], batch_id: int) -> None:
    """When it is time, store the current table of a change log as its new sum.

    The sum is noted once it is complete, so a run that breaks off leaves the earlier
    one in use. Files of summed-up batches stay until their owner removes them.
    """
    if batch_id - summed_up_to(spark, path) < SUM_UP_EVERY:
        return
    store_batch(latest_rows(read_log(spark, path), key), f"{path}_sums", batch_id)
    store_batch(spark.createDataFrame([(batch_id,)], "up_to long"), f"{path}_summed_up", batch_id)


def start_aggregate_stream(aggregated: DataFrame, path: str, key: list[str], checkpoint: str, on_batch=None, available_now=True):
    start_summed_log(aggregated.sparkSession, path, aggregated.schema)
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_changes(path, key, on_batch))
        .option("checkpointLocation", checkpoint)
    )
    return run_stream(writer, available_now)


def read_changes(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    return latest_rows(read_log(spark, path), key)


def with_ahead(counts: DataFrame, ahead: DataFrame, key: list[str]) -> DataFrame:
    """Real-time counts with those of the posts that were kept apart added."""
    return counts.unionByName(ahead).groupBy(*key).agg(F.sum("tweet_count").alias("tweet_count")).select(*counts.columns)


def read_hashtag_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current hourly hashtag counts."""
    counts = read_changes(spark, paths.hashtag_counts, TAG_KEY)
    return with_ahead(counts, hashtag_counts(ahead_posts(spark, paths)), TAG_KEY)


def read_language_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current sliding-window language counts."""
    counts = read_changes(spark, paths.language_windows, WINDOW_KEY)
    return with_ahead(counts, language_windows(ahead_posts(spark, paths)), WINDOW_KEY)


def run_post_pipeline(spark: SparkSession, data_dir: str, paths: StreamPaths) -> None:
    """Topic to streaming Silver, then Silver to the real-time Gold tables and alerts."""
    start_silver_stream(topic_records(spark, data_dir), paths)
    start_ahead_stream(spark, paths)
    start_summed_log(spark, paths.alerts, EVALUATION_SCHEMA)
    posts = silver_post_stream(spark, paths).withWatermark("created_at", WATERMARK)
    start_aggregate_stream(
        hashtag_counts(posts),
        paths.hashtag_counts,
        TAG_KEY,
        paths.checkpoint("hashtag_counts"),
        on_batch=alert_updater(paths),
    )
    start_aggregate_stream(
        language_windows(posts),
        paths.language_windows,
        WINDOW_KEY,
        paths.checkpoint("language_windows"),
    )


def streaming_hashtag_counts_hourly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the real-time pipeline over the whole topic; the current hourly hashtag counts."""
    configure(spark)
    paths = StreamPaths(root or work_dir(spark, "stream"))
    run_post_pipeline(spark, data_dir, paths)
    return read_hashtag_counts(spark, paths)


def streaming_language_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the real-time pipeline over the whole topic; the current sliding-window language counts."""
    configure(spark)
    paths = StreamPaths(root or work_dir(spark, "stream"))
    run_post_pipeline(spark, data_dir, paths)
    return read_language_windows(spark, paths)


# --- Spike alerts ---------------------------------------------------------------------------


#: An alert compares an hour with so many hours before it.
LOOKBACK_HOURS = 24

EVALUATION_SCHEMA = "hour timestamp, hashtag string, tweet_count bigint, baseline double, is_spike boolean"


def spike_levels(counts: DataFrame, min_count: int = 20, factor: float = 3.0) -> DataFrame:
    """Each hour and hashtag with its baseline and whether the count is a spike.

    The baseline is the mean count over the ``LOOKBACK_HOURS`` hours before, hours
    without the tag counting 0. A spike has at least ``min_count`` posts and
    ``factor`` times the baseline.
    """
    w = Window.partitionBy("hashtag").orderBy("_h").rangeBetween(-LOOKBACK_HOURS, -1)
    total = F.coalesce(F.sum("tweet_count").over(w), F.lit(0))
    leveled = counts.withColumn("_h", (F.unix_seconds("hour") / 3600).cast("long")).withColumn(
        "baseline", total / F.lit(float(LOOKBACK_HOURS))
    )
    spike = (F.col("tweet_count") >= min_count) & (F.col("tweet_count") >= F.col("baseline") * factor)
    return leveled.select("hour", "hashtag", "tweet_count", "baseline", spike.alias("is_spike"))


def full_history(levels: DataFrame, posts: DataFrame) -> DataFrame:
    """The spikes in hours that start at least ``LOOKBACK_HOURS`` after the hour of the earliest post."""
    first = posts.agg(F.date_trunc("hour", F.min("created_at")).alias("_first"))
    late_enough = F.col("hour") >= F.col("_first") + F.expr(f"INTERVAL {LOOKBACK_HOURS} HOURS")
    spikes = levels.where("is_spike").join(F.broadcast(first), late_enough)
    return spikes.select("hour", "hashtag", "tweet_count", "baseline")


def touched_levels(counts: DataFrame, updates: DataFrame, min_count: int = 20, factor: float = 3.0) -> DataFrame:
    """:func:`spike_levels` of the hours and hashtags in ``updates`` and of the day after each."""
    hours = F.expr(f"sequence(hour, hour + INTERVAL {LOOKBACK_HOURS} HOURS, INTERVAL 1 HOUR)")
    touched = updates.select(F.col("hashtag").alias("_tag"), F.explode(hours).alias("_hour")).distinct()
    same_tag = F.col("hashtag").eqNullSafe(F.col("_tag"))
    tags = counts.join(updates.select(F.col("hashtag").alias("_tag")).distinct(), same_tag, "left_semi")
    return spike_levels(tags, min_count, factor).join(touched, same_tag & (F.col("hour") == F.col("_hour")), "left_semi")


def alert_updater(paths: StreamPaths, min_count: int = 20, factor: float = 3.0):
    """After each hashtag-count batch, evaluate the hours it touches and the day after them.

    Evaluations are written to the alert log with the batch id; the latest per hour
    and hashtag counts. Whether an hour has a full day of posts before it is decided
    by the reader, since a late post can change that for hours no batch touches.
    Only the part of the count log around the touched hours is read.
    """

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        low, high = updates.agg(F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
        if low is None:
            return
        day = LOOKBACK_HOURS * 3600
        near = F.col("hour").between(F.timestamp_seconds(F.lit(low - day)), F.timestamp_seconds(F.lit(high + day)))
        counts = latest_rows(read_log(spark, paths.hashtag_counts).where(near), TAG_KEY)
        store_batch(touched_levels(counts, updates, min_count, factor), paths.alerts, batch_id)
        sum_up_changes(spark, paths.alerts, TAG_KEY, batch_id)

    return on_batch


def read_alerts(spark: SparkSession, paths: StreamPaths, min_count: int = 20, factor: float = 3.0) -> DataFrame:
    """The current alerts of the real-time pipeline.

    Hours that posts dated after their arrival count in are evaluated here.
    """
    levels = read_changes(spark, paths.alerts, TAG_KEY)
    ahead = touched_levels(read_hashtag_counts(spark, paths), hashtag_counts(ahead_posts(spark, paths)), min_count, factor)
    same = (levels["hour"] == ahead["hour"]) & levels["hashtag"].eqNullSafe(ahead["hashtag"])
    levels = levels.join(ahead, same, "left_anti").unionByName(ahead)
    return full_history(levels, read_stream_silver(spark, paths))


def streaming_spike_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the real-time pipeline over the whole topic; the current alerts."""
    configure(spark)
    paths = StreamPaths(root or work_dir(spark, "stream"))
    run_post_pipeline(spark, data_dir, paths)
    return read_alerts(spark, paths)
