"""All layers as one continuous job: from the topic through Bronze and Silver to every Gold table.

Each micro-batch is parsed once and stored under its number in every layer: its
accepted records in Bronze, the rejected ones in quarantine, its new posts in
Silver, and the Gold hours and days that these posts fall in, computed anew from
all of Silver. The batch counts once its number is in the list of finished
batches, which is written last. Readers see finished batches only, the same ones in
all layers, and a batch that broke off is repeated in place of its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import cleaning, gold, ingest
from feedloom.schemas import CORE_COLUMNS, MESSAGE_SCHEMA
from feedloom.session import configure, work_dir
from feedloom.streaming.jobs import StreamPaths, land_batch, run_stream, start_change_log, store_batch, stream_order, topic_records

#: After so many batches the Gold tables are written whole again, so that readers need no older files.
WHOLE_EVERY = 64

POSTS = [*CORE_COLUMNS, *ingest.RECORD_ID, "ingested_at"]


class LayerPaths(StreamPaths):
    """Where the continuous job keeps its layers."""

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def buckets(self) -> str:
        return f"{self.root}/gold_buckets"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished_batches"


def finished_batches(spark: SparkSession, paths: LayerPaths) -> tuple[int, int]:
    """The last finished batch and the last one that wrote the Gold tables whole; -1 if there is none."""
    done = spark.read.parquet(paths.finished).agg(F.max("batch_id"), F.max("whole_since")).first()
    return tuple(-1 if x is None else x for x in done)


def read_posts(spark: SparkSession, paths: LayerPaths, last: int | None = None) -> DataFrame:
    """Silver up to batch ``last``, by default the last finished one."""
    last = finished_batches(spark, paths)[0] if last is None else last
    return spark.read.parquet(paths.silver).where(F.col("batch_id") <= last)


def read_gold(spark: SparkSession, paths: LayerPaths, name: str) -> DataFrame:
    """A Gold table as of the last finished batch: each hour or day as the latest batch that touched it left it."""
    last, whole = finished_batches(spark, paths)
    bucket = gold.GOLD_TABLES[name][1]
    held = F.col("batch_id").between(whole, last)
    rows = spark.read.parquet(paths.gold(name)).where(held)
    latest = spark.read.parquet(paths.buckets).where(held & (F.col("unit") == bucket))
    latest = latest.groupBy(F.col("bucket").alias("_bucket")).agg(F.max("batch_id").alias("_batch"))
    current = (rows[bucket].cast("timestamp") == latest["_bucket"]) & (rows["batch_id"] == latest["_batch"])
    return rows.join(latest, current, "left_semi").drop("batch_id")


def _store_gold(posts: DataFrame, paths: LayerPaths, batch_id: int) -> int:
    """Store the Gold hours and days of this batch's posts, or all of them when it is time; returns the batch they are whole since."""
    spark = posts.sparkSession
    last, whole = finished_batches(spark, paths)
    new = posts.where(F.col("batch_id") == batch_id)
    units = {"hour": F.date_trunc("hour", "created_at"), "day": F.date_trunc("day", "created_at")}
    touched = {unit: new.select(start.alias("bucket")).distinct() for unit, start in units.items()}
    rows = gold.rollup_columns(posts.join(new.select("created_day").distinct(), "created_day", "left_semi")).persist()
    try:
        again = batch_id - max(whole, 0) >= WHOLE_EVERY
        buckets = [t.select(F.lit(unit).alias("unit"), "bucket") for unit, t in touched.items()]
        buckets = buckets[0].unionByName(buckets[1])
        if again:
            buckets = buckets.unionByName(spark.read.parquet(paths.buckets).where(F.col("batch_id") <= last).select("unit", "bucket"))
        for name, (build, unit) in gold.GOLD_TABLES.items():
            own = rows.join(touched[unit], units[unit] == F.col("bucket"), "left_semi")
            table = build(own)
            if again:
                others = read_gold(spark, paths, name)
                others = others.join(touched[unit], others[unit].cast("timestamp") == F.col("bucket"), "left_anti")
                table = table.unionByName(others)
            store_batch(table, paths.gold(name), batch_id)
        store_batch(buckets.distinct(), paths.buckets, batch_id)
    finally:
        rows.unpersist()
    return batch_id if again else whole


def layer_updater(paths: LayerPaths):
    """A foreachBatch function that takes one micro-batch of the topic through all layers."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, _ = finished_batches(spark, paths)
        if batch_id <= last:
            return
        checked = ingest.validate_messages(batch).persist()
        try:
            land_batch(checked, paths, batch_id)
            posts = cleaning.require_fields(ingest.bronze_table(checked))
            first = cleaning.keep_first(posts, ["tweet_id"], stream_order())
            fresh = first.join(read_posts(spark, paths, last).select("tweet_id"), "tweet_id", "left_anti")
            fresh = fresh.select(*POSTS, F.to_date("created_at").alias("created_day"))
            store_batch(fresh, paths.silver, batch_id, partition_by=("created_day",))
        finally:
            checked.unpersist()
        whole = _store_gold(read_posts(spark, paths, batch_id), paths, batch_id)
        store_batch(spark.createDataFrame([(whole,)], "whole_since long"), paths.finished, batch_id)

    return handle


def start_layers(records: DataFrame, paths: LayerPaths, available_now: bool = True):
    """Keep all layers up to date from a stream of topic records; started again, it goes on where it stopped."""
    spark = records.sparkSession
    none = cleaning.require_fields(ingest.bronze_table(spark.createDataFrame([], MESSAGE_SCHEMA))).select(*POSTS)
    start_change_log(spark, paths.finished, "whole_since long")
    start_change_log(spark, paths.buckets, "unit string, bucket timestamp")
    start_change_log(spark, paths.silver, none.schema, "created_day=1970-01-01")
    for name, (build, _) in gold.GOLD_TABLES.items():
        start_change_log(spark, paths.gold(name), build(none).schema)
    writer = records.writeStream.foreachBatch(layer_updater(paths)).option("checkpointLocation", paths.checkpoint("layers"))
    return run_stream(writer, available_now)


def streaming_layers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the continuous job over the whole topic; the stored hourly summary."""
    configure(spark)
    paths = LayerPaths(root or work_dir(spark, "layers"))
    start_layers(topic_records(spark, data_dir), paths)
    return read_gold(spark, paths, "hourly_activity_summary")
