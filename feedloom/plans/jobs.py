"""Jobs that write: Silver appends and merges, Gold rebuilds, the daily batch, retention and SQL views.

Each job writes under a folder it is given; the ``(spark, data_dir)`` entry
points create a fresh folder under the session's checkpoint root for their
output and return a DataFrame that reads back what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.clock import AsOf, as_of_column
from feedloom.functions.json_fields import json_string
from feedloom.operators import cleaning, gold, ingest, sharing
from feedloom.schemas import SILVER_STORED_COLUMNS, SILVER_STORED_SCHEMA
from feedloom.session import configure, work_dir
from feedloom.sources import bronze as bronze_src
from feedloom.sources import gold_versions, stores, tables, topic

# --- Gold -------------------------------------------------------------------------------


@dataclass
class GoldWrite:
    """One rebuilt Gold table: where it is, its schema and how many rows were written."""

    path: str
    schema: object
    rows: int

    def read(self, spark: SparkSession, fmt: str = "parquet") -> DataFrame:
        return stores.read_gold(spark, self.path, self.schema, fmt)


def refresh_gold(
    posts: DataFrame, gold_root: str, fmt: str = "parquet", on_table: Callable[[str], None] | None = None
) -> dict[str, GoldWrite]:
    """Rebuild every stored Gold table from Silver ``posts`` and publish them together.

    The columns that Gold needs are persisted once and feed all five rollups, so
    Silver is scanned and de-duplicated a single time.  The tables are written
    apart from the published ones, partitioned by their hour or day column, and
    readers see them once all are complete and no table has two rows with one key
    (see :mod:`feedloom.sources.gold_versions`).  ``on_table`` is told the name of
    each table when it is written.
    """
    spark = posts.sparkSession
    version = gold_versions.latest_version(spark, gold_root) + 1
    cached = gold.rollup_columns(posts).persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()

    def write(name: str) -> GoldWrite:
        build, bucket = gold.GOLD_TABLES[name]
        obs = Observation(name)
        table = build(cached).persist(StorageLevel.MEMORY_AND_DISK)
        gold_versions.check_keys(table, name, gold.GOLD_KEYS[name])
        path = f"{gold_versions.version_folder(gold_root, version)}/{name}"
        stores.overwrite_gold(table.observe(obs, F.count(F.lit(1)).alias("rows")), path, bucket, fmt)
        written = GoldWrite(path, table.schema, int(obs.get.get("rows", 0)))
        table.unpersist()
        if on_table is not None:
            on_table(name)
        return written

    try:
        tables_written = {name: write(name) for name in gold.GOLD_TABLES}
    finally:
        cached.unpersist()
    gold_versions.publish(spark, gold_root, version)
    return tables_written


def touched_posts(silver: DataFrame, batch: DataFrame) -> DataFrame:
    """The posts of the UTC days that ``batch`` has posts of, one row each, with what Gold needs.

    The span of the batch is a filter on the scan of Silver, and copies, which agree
    in their creation time, are removed only among the posts that are left.
    """
    day = F.date_trunc("day", "created_at")
    first, last = batch.agg(F.min(day).cast("string"), F.max(day + F.expr("INTERVAL 1 DAY")).cast("string")).first()
    near = F.col("created_at").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))
    days = batch.select(day.alias("_day")).distinct()
    return gold.rollup_columns(cleaning.silver_posts(silver.where(near).join(days, day == F.col("_day"), "left_semi")))


def refresh_touched_gold(silver: DataFrame, batch: DataFrame, gold_root: str) -> DataFrame:
    """Rebuild only the stored Gold hours and days that the created posts of ``batch`` fall in.

    ``silver`` includes the batch and may hold copies. One row per Gold table and touched
    bucket: its rows before and after, and the posts or mentions it counts now.
    Other buckets keep their files; an empty batch changes nothing.
    """
    spark = silver.sparkSession
    folder = gold_versions.published_folder(spark, gold_root)
    posts = touched_posts(silver, batch).persist(StorageLevel.MEMORY_AND_DISK)
    reports = []
    for name, (build, bucket) in gold.GOLD_TABLES.items():
        unit = "day" if name == "active_users_by_day" else "hour"
        touched = batch.select(F.date_trunc(unit, "created_at").alias("bucket")).distinct()
        table = build(posts.join(touched, F.date_trunc(unit, posts["created_at"]) == touched["bucket"], "left_semi"))
        path = f"{folder}/{name}"
        stored = stores.read_gold(spark, path, table.schema).withColumn("bucket", F.col(bucket).cast("timestamp"))
        # counted before the partitions change
        before = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows_before")).checkpoint()
        writer = table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(bucket).parquet(path)
        measure = next(c for c in ("tweet_count", "tweets_count", "total_tweets") if c in table.columns)
        stored = stores.read_gold(spark, path, table.schema).withColumn("bucket", F.col(bucket).cast("timestamp"))
        after = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows_after"), F.sum(measure).alias("count_after"))
        counts = touched.join(before, "bucket", "left").join(after, "bucket", "left")
        reports.append(counts.na.fill(0).select(F.lit(name).alias("table_name"), "bucket", "rows_before", "rows_after", "count_after"))
    posts.unpersist()
    return reduce(DataFrame.unionByName, reports)


def gold_row_counts(spark: SparkSession, written: dict[str, GoldWrite]) -> DataFrame:
    """The write report: one row per Gold table with the rows written."""
    return spark.createDataFrame(
        [(name, w.rows) for name, w in written.items()], "table_name string, row_count bigint"
    )


def gold_refresh(spark: SparkSession, data_dir: str, gold_root: str | None = None) -> DataFrame:
    """Rebuild the Gold tables from the whole Silver history; one row per table with its row count."""
    configure(spark)
    root = gold_root or work_dir(spark, "gold")
    posts = cleaning.silver_posts(tables.silver_tweets(spark, data_dir))
    return gold_row_counts(spark, refresh_gold(posts, root))


def gold_overwrite(
    spark: SparkSession, data_dir: str, first_before: str = "2026-12-01", gold_path: str | None = None
) -> DataFrame:
    """Write the hourly hashtag table from posts created before ``first_before``, then replace it from all posts.

    The result is the table read back after the second write; nothing of the
    first write survives.
    """
    configure(spark)
    path = gold_path or f"{work_dir(spark, 'gold-overwrite')}/popular_hashtags_by_hour"
    posts = cleaning.silver_posts(tables.silver_tweets(spark, data_dir))
    early = gold.popular_hashtags_by_hour(posts.where(F.col("created_at") < F.lit(first_before).cast("timestamp")))
    stores.overwrite_gold(early, path, "hour")
    full = gold.popular_hashtags_by_hour(posts)
    stores.overwrite_gold(full, path, "hour")
    return stores.read_gold(spark, path, full.schema)


# --- Silver -----------------------------------------------------------------------------


def insert_by_name(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Append rows that supply five columns (in their own order) to an empty Silver-shaped table."""
    configure(spark)
    path = target_path or f"{work_dir(spark, 'insert-by-name')}/silver"
    stores.create_empty_table(spark, path, SILVER_STORED_SCHEMA, [stores.SILVER_PARTITION])
    source = tables.silver_tweets(spark, data_dir).select("tweet_id", "text", "created_at", "hashtags", "like_count")
    stores.insert_by_name(source, path, SILVER_STORED_SCHEMA, [stores.SILVER_PARTITION])
    back = stores.read_silver(spark, path)
    return back.select("tweet_id", "created_at", "like_count", "user_id", "processed_at")


def new_posts(batch: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Batch rows whose tweet_id the existing Silver does not hold (exact string match)."""
    return batch.join(existing_ids.select("tweet_id"), "tweet_id", "left_anti")


def merge_into_silver(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Silver with each tweet_id once: the existing first-processed row, else the batch row."""
    kept = cleaning.silver_posts(existing).select(*SILVER_STORED_COLUMNS)
    fresh = new_posts(batch.select(*SILVER_STORED_COLUMNS), existing)
    return kept.unionByName(fresh)


def silver_upsert(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, target_path: str | None = None
) -> DataFrame:
    """Merge a batch cleaned from all Bronze objects into Silver, storing each post id once."""
    configure(spark)
    path = target_path or f"{work_dir(spark, 'silver-upsert')}/silver"
    existing = tables.silver_tweets(spark, data_dir)
    batch = cleaning.silver_table(tables.bronze_objects(spark, data_dir), as_of)
    merged = merge_into_silver(existing, batch)
    merged.write.mode("overwrite").partitionBy(stores.SILVER_PARTITION).parquet(path)
    back = stores.read_silver(spark, path)
    return back.select("tweet_id", "created_at", "user_id", "processed_at", "processing_date")


# --- Daily batch ------------------------------------------------------------------------


@dataclass
class DailyBatchResult:
    """What one run of the daily job did."""

    appended: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    gold: dict[str, GoldWrite] = field(default_factory=dict)


def run_daily_batch(
    spark: SparkSession,
    objects: DataFrame,
    silver_path: str,
    gold_root: str | None,
    day: str | dt.date | None = None,
    as_of: AsOf = None,
    fmt: str = "parquet",
) -> DailyBatchResult:
    """Bronze objects of ``day`` (all when empty) to new Silver rows, then a Gold rebuild.

    Steps: prune Bronze to the day; cast and require fields; keep one
    candidate per id; drop ids Silver already holds; append the rest; rebuild
    Gold from all of Silver.  The new rows are checkpointed before the append,
    so the returned frame does not re-run the anti-join against the grown
    table.  Without ``gold_root`` Gold is left to :func:`refresh_touched_gold`.  Nothing is written when no row remains, and a rerun appends nothing.
    """
    configure(spark)
    read_obs, valid_obs = Observation("bronze_read"), Observation("silver_valid")
    picked = bronze_src.objects_for_day(objects, day).select("object_key", "body")
    picked = picked.observe(read_obs, F.count(F.lit(1)).alias("read"))
    candidates = cleaning.silver_candidates(picked).observe(valid_obs, F.count(F.lit(1)).alias("valid"))
    survivors = cleaning.dedup_by_id(candidates)
    existing = stores.read_silver(spark, silver_path, fmt)
    fresh = new_posts(survivors, existing)
    rows = cleaning.stamp_processing(cleaning.with_derived(fresh), as_of).select(
        *cleaning.SILVER_TABLE_COLUMNS
    )
    rows = rows.checkpoint(eager=True)
    counts = {"read": read_obs.get.get("read", 0), "valid": valid_obs.get.get("valid", 0)}
    counts["appended"] = rows.count()
    result = DailyBatchResult(appended=rows, counts=counts)
    if counts["appended"] == 0:
        return result
    stores.append_silver(rows, silver_path, fmt, merge_schema=True)
    if gold_root is None:
        return result
    silver = stores.read_silver(spark, silver_path, fmt)
    result.gold = refresh_gold(cleaning.silver_posts(silver), gold_root, fmt)
    return result


def daily_output(result: DailyBatchResult) -> DataFrame:
    return result.appended.select(
        "tweet_id", "created_at", "user_id", "text_length", "sentiment_category", "total_engagement", "processing_date"
    )


# --- Reports over the raw layers ----------------------------------------------------------


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects read, objects that pass require_fields, and distinct ids among those; one pass over Bronze."""
    configure(spark)
    cast = cleaning.cast_payload(tables.bronze_objects(spark, data_dir).select("body"), keep=[])
    valid = F.col("tweet_id").isNotNull() & F.col("text").isNotNull() & F.col("created_at").isNotNull()
    totals = cast.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(valid).alias("valid"),
        F.count_distinct(F.when(valid, F.col("tweet_id"))).alias("deduplicated"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in ("read", "valid", "deduplicated")]
            )
        ).alias("s")
    ).select("s.stage", "s.rows")


# Days each layer is kept, counted back from the processing clock.
RETENTION_DAYS = {"bronze": 30, "silver": 90, "gold": 365}


def retention_report(
    bronze_objects: DataFrame,
    silver: DataFrame,
    as_of: AsOf = None,
    bronze_days: int = RETENTION_DAYS["bronze"],
    silver_days: int = RETENTION_DAYS["silver"],
) -> DataFrame:
    """Rows per layer and partition date, and whether the partition is within its retention period."""
    today = F.to_date(as_of_column(as_of))
    b = bronze_objects.groupBy(bronze_src.key_date().alias("partition_date")).agg(F.count(F.lit(1)).alias("rows"))
    s = silver.groupBy(F.col("processing_date").alias("partition_date")).agg(F.count(F.lit(1)).alias("rows"))
    b = b.select(F.lit("bronze").alias("layer"), "*", (F.col("partition_date") >= F.date_sub(today, bronze_days)).alias("kept"))
    s = s.select(F.lit("silver").alias("layer"), "*", (F.col("partition_date") >= F.date_sub(today, silver_days)).alias("kept"))
    return b.unionByName(s)


def gold_retention(
    spark: SparkSession, data_dir: str, as_of: AsOf = None, days: int = RETENTION_DAYS["gold"], gold_root: str | None = None
) -> DataFrame:
    """Build the Gold tables and report which of their hours and days retention keeps.

    Whole UTC dates are kept or expire together. Nothing is deleted; see :func:`expire_partitions`.
    """
    configure(spark)
    posts = cleaning.silver_posts(tables.silver_tweets(spark, data_dir))
    written = refresh_gold(posts, gold_root or work_dir(spark, "gold"))
    oldest = F.date_sub(F.to_date(as_of_column(as_of)), days)
    reports = []
    for name, table in written.items():
        bucket = F.col(gold.GOLD_TABLES[name][1]).cast("timestamp").alias("bucket")
        rows = table.read(spark).groupBy(bucket).agg(F.count(F.lit(1)).alias("rows"))
        reports.append(rows.select(F.lit(name).alias("table_name"), "*", (F.to_date("bucket") >= oldest).alias("kept")))
    return reduce(DataFrame.unionByName, reports)


def expire_partitions(
    spark: SparkSession, table: str, column: str, as_of: AsOf, days: int, enabled: bool = False
) -> list[str]:
    """Drop partitions of catalog ``table`` older than ``days`` before ``as_of``; return the dropped values.

    Deletion happens only when ``enabled``; otherwise the expired values are
    only reported.  The catalog removes the partition data itself.
    """
    cutoff = F.date_sub(F.to_date(as_of_column(as_of)), days)
    values = spark.table(table).select(column).distinct().where(F.col(column) < cutoff)
    expired = sorted(str(r[0]) for r in values.collect())
    if enabled:
        for v in expired:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{v}')")
    return expired


def layer_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    bronze_days: int = RETENTION_DAYS["bronze"],
    silver_days: int = RETENTION_DAYS["silver"],
) -> DataFrame:
    """Which Bronze and Silver partitions retention keeps and which expire."""
    configure(spark)
    return retention_report(
        tables.bronze_objects(spark, data_dir), tables.silver_tweets(spark, data_dir), as_of, bronze_days, silver_days
    )


# --- SQL access -------------------------------------------------------------------------------


def register_layer_views(spark: SparkSession, messages: DataFrame, silver: DataFrame) -> dict[str, DataFrame]:
    """Register the Bronze, Silver and Gold ranking views by name so that SQL can query them."""
    posts = cleaning.silver_posts(silver)
    views = {
        "bronze_tweets_view": ingest.bronze_view(messages).withColumn("date_partition", F.col("partition_date")),
        "silver_tweets_view": cleaning.silver_view(posts),
        "popular_hashtags_view": gold.popular_hashtags_view(gold.popular_hashtags_by_hour(posts)),
        "active_users_view": gold.active_users_view(gold.active_users_by_day(posts)),
        "regional_activity_view": gold.regional_activity_view(gold.tweet_volume_by_region(posts)),
        "language_metrics_view": gold.language_metrics_view(gold.tweet_metrics_by_language(posts)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def sql_views_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the layer views and count each one's rows through SQL."""
    configure(spark)
    views = register_layer_views(spark, tables.tweet_messages(spark, data_dir), tables.silver_tweets(spark, data_dir))
    union = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in views)
    return spark.sql(union)


# --- Publishing -------------------------------------------------------------------------------


def publish_keyed_json(spark: SparkSession, data_dir: str, sink_path: str | None = None) -> DataFrame:
    """Publish every stored Silver row as a keyed JSON record to a keyed file sink and read the records back."""
    configure(spark)
    path = sink_path or f"{work_dir(spark, 'publish')}/records"
    topic.publish(topic.to_keyed_json(tables.silver_tweets(spark, data_dir)), path=path)
    return spark.read.parquet(path)


def masked_silver_export(spark: SparkSession, data_dir: str, secret: str, path: str | None = None) -> DataFrame:
    """Write Silver for sharing, with authors masked by ``secret``, and read it back."""
    configure(spark)
    path = path or f"{work_dir(spark, 'masked')}/posts"
    posts = cleaning.silver_posts(tables.silver_tweets(spark, data_dir))
    sharing.masked_posts(posts, sharing.Secret(secret)).write.parquet(path)
    return spark.read.parquet(path)


def client_app_column(objects: DataFrame) -> DataFrame:
    """Bronze objects with the payload's ``client_app`` when it is a JSON string."""
    return objects.withColumn("client_app", json_string(cleaning.parse_payload(F.col("body"))["client_app"]))


def bronze_compaction(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Pack all Bronze objects into larger files; records, bytes and write times per date and hour."""
    configure(spark)
    packed = bronze_src.packed_objects(tables.bronze_objects(spark, data_dir), path or f"{work_dir(spark, 'packed')}/bronze")
    return packed.groupBy("date", "hour").agg(
        F.count("body").alias("records"),
        F.sum(F.octet_length("body")).cast("bigint").alias("payload_bytes"),
        F.min("last_modified").alias("first_written"),
        F.max("last_modified").alias("last_written"),
    )
