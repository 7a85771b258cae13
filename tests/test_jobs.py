"""Jobs that write: round trips, laws of the Silver merge and the daily batch, Gold rebuilds, views and retention."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedloom.operators import cleaning, gold
from feedloom.plans import jobs, queries
from feedloom.schemas import SILVER_STORED_COLUMNS, SILVER_STORED_SCHEMA
from feedloom.session import work_dir
from feedloom.sources import stores, tables

AS_OF = "2026-12-29 12:30:00"


def _bag(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _staged_silver(spark, data_dir):
    path = f"{work_dir(spark, 'silver-test')}/silver"
    stores.append_silver(tables.silver_tweets(spark, data_dir), path)
    return path


def test_silver_append_keeps_every_row(spark, small_dir):
    path = _staged_silver(spark, small_dir)
    batch = cleaning.silver_table(tables.bronze_objects(spark, small_dir), AS_OF)
    stores.append_silver(batch, path)
    back = stores.read_silver(spark, path)
    assert back.count() == tables.silver_tweets(spark, small_dir).count() + batch.count()
    assert back.where(F.col("processing_date") == dt.date(2026, 12, 29)).count() >= batch.count()


def test_schema_merge_adds_column(spark, data_dir):
    path = _staged_silver(spark, data_dir)
    objects = jobs.client_app_column(tables.bronze_objects(spark, data_dir))
    batch = cleaning.silver_table(objects, AS_OF, extra=("client_app",))
    stores.append_silver(batch.select(*SILVER_STORED_COLUMNS, "client_app"), path, merge_schema=True)
    back = stores.read_silver(spark, path, merge_schema=True)
    assert "client_app" in back.columns
    old = back.where(F.col("processed_at") != F.lit(AS_OF).cast("timestamp"))
    assert old.where(F.col("client_app").isNotNull()).count() == 0
    bodies = [json.loads(r.body) for r in tables.bronze_objects(spark, data_dir).collect()]
    sent = {(b.get("tweet_id"), b["client_app"]) for b in bodies if isinstance(b.get("client_app"), str)}
    appended = {r.tweet_id for r in batch.select("tweet_id").collect()}
    got = {(r.tweet_id, r.client_app) for r in back.where(F.col("client_app").isNotNull()).collect()}
    assert got == {(i, app) for i, app in sent if i in appended} and got


def test_insert_by_name_fills_missing_with_null(spark, small_dir):
    back = jobs.insert_by_name(spark, small_dir)
    src = tables.silver_tweets(spark, small_dir)
    assert _bag(back, ["tweet_id", "created_at", "like_count"]) == _bag(src, ["tweet_id", "created_at", "like_count"])
    assert back.where(F.col("user_id").isNotNull() | F.col("processed_at").isNotNull()).count() == 0


def test_gold_overwrite_leaves_only_second_write(spark, small_dir):
    back = jobs.gold_overwrite(spark, small_dir)
    want = queries.popular_hashtags_by_hour(spark, small_dir)
    cols = ["hour", "hashtag", "tweet_count", "unique_mentions", "total_engagement"]
    assert _bag(back, cols) == _bag(want, cols)


def test_gold_refresh_writes_each_query(spark, small_dir):
    root = work_dir(spark, "gold-test")
    posts = cleaning.silver_posts(tables.silver_tweets(spark, small_dir))
    written = jobs.refresh_gold(posts, root)
    for name, (build, bucket) in gold.GOLD_TABLES.items():
        want = build(posts)
        back = written[name].read(spark)
        assert written[name].rows == want.count() == back.count()
        assert _bag(back, want.columns[:3]) == _bag(want, want.columns[:3])
    again = jobs.refresh_gold(posts, root)
    assert {n: w.rows for n, w in again.items()} == {n: w.rows for n, w in written.items()}


def test_touched_days_filter_the_scan(spark, small_dir):
    silver = tables.silver_tweets(spark, small_dir)
    plan = jobs.touched_posts(silver, silver.limit(5))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_daily_batch_rerun_appends_nothing(spark, small_dir):
    path = _staged_silver(spark, small_dir)
    gold_root = work_dir(spark, "gold-daily")
    objects = tables.bronze_objects(spark, small_dir)
    first = jobs.run_daily_batch(spark, objects, path, gold_root, "", AS_OF)
    held = {r.tweet_id for r in tables.silver_tweets(spark, small_dir).select("tweet_id").collect()}
    appended = first.appended.collect()
    assert appended and not ({r.tweet_id for r in appended} & held)
    assert len({r.tweet_id for r in appended}) == len(appended)
    assert first.counts["read"] == objects.count() and first.counts["appended"] == len(appended)
    assert first.gold["popular_hashtags_by_hour"].rows > 0
    again = jobs.run_daily_batch(spark, objects, path, gold_root, "", AS_OF)
    assert again.counts["appended"] == 0 and again.gold == {}


def test_daily_batch_for_missing_day_writes_nothing(spark, small_dir):
    path = _staged_silver(spark, small_dir)
    before = stores.read_silver(spark, path).count()
    result = jobs.run_daily_batch(
        spark, tables.bronze_objects(spark, small_dir), path, work_dir(spark, "gold-none"), "2026-08-01", AS_OF
    )
    assert result.counts == {"read": 0, "valid": 0, "appended": 0}
    assert stores.read_silver(spark, path).count() == before


def test_silver_upsert_is_idempotent(spark, small_dir):
    merged = jobs.silver_upsert(spark, small_dir, as_of=AS_OF)
    assert merged.count() == merged.select("tweet_id").distinct().count()
    existing = cleaning.silver_posts(tables.silver_tweets(spark, small_dir))
    kept = merged.join(existing.select("tweet_id", F.col("processed_at").alias("first")), "tweet_id")
    assert kept.where(F.col("processed_at") != F.col("first")).count() == 0
    target = f"{work_dir(spark, 'upsert-again')}/silver"
    batch = cleaning.silver_table(tables.bronze_objects(spark, small_dir), AS_OF)
    again = jobs.merge_into_silver(stores.read_silver(spark, merged.inputFiles()[0].rsplit("/processing_date=", 1)[0]), batch)
    again.write.partitionBy("processing_date").parquet(target)
    cols = ["tweet_id", "created_at", "processed_at"]
    assert _bag(stores.read_silver(spark, target), cols) == _bag(merged, cols)


def test_retention_report(spark, small_dir):
    rep = jobs.layer_retention(spark, small_dir, as_of=AS_OF)
    for r in rep.collect():
        days = 30 if r.layer == "bronze" else 90
        assert r.kept == (r.partition_date >= dt.date(2026, 12, 29) - dt.timedelta(days=days))
    assert rep.where("layer = 'bronze'").agg(F.sum("rows")).first()[0] == tables.bronze_objects(spark, small_dir).count()


def test_expire_partitions_only_when_enabled(spark, small_dir):
    table = "retention_check_silver"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    tables.silver_tweets(spark, small_dir).write.partitionBy("processing_date").saveAsTable(table)
    total = spark.table(table).count()
    expired = jobs.expire_partitions(spark, table, "processing_date", AS_OF, 90, enabled=False)
    assert expired and spark.table(table).count() == total
    jobs.expire_partitions(spark, table, "processing_date", AS_OF, 90, enabled=True)
    left = spark.table(table)
    assert left.where(F.col("processing_date") < F.lit("2026-09-30").cast("date")).count() == 0
    assert left.count() < total
    spark.sql(f"DROP TABLE {table}")


def test_views_resolve_by_name(spark, small_dir):
    counts = {r.view_name: r.row_count for r in jobs.sql_views_over_layers(spark, small_dir).collect()}
    assert counts["popular_hashtags_view"] == queries.popular_hashtags_view(spark, small_dir).count()
    assert counts["silver_tweets_view"] == queries.silver_view(spark, small_dir).count()
    assert spark.sql("SELECT count(*) FROM bronze_tweets_view WHERE date_partition = partition_date").first()[0] == (
        counts["bronze_tweets_view"]
    )


def test_publish_round_trip(spark, small_dir):
    records = jobs.publish_keyed_json(spark, small_dir)
    src = tables.silver_tweets(spark, small_dir)
    parsed = records.select(F.decode("key", "UTF-8").alias("k"), F.from_json(F.decode("value", "UTF-8"), SILVER_STORED_SCHEMA).alias("v"))
    assert parsed.where(F.col("k") != F.col("v.tweet_id")).count() == 0
    back = parsed.select("v.*")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_layer_catalog_resolves_qualified_names(spark, small_dir):
    from feedloom.plans import catalog

    listing = {(r.namespace, r.table_name): r.row_count for r in catalog.layer_catalog(spark, small_dir, "listed_").collect()}
    assert listing[("silver", "tweets")] == tables.silver_tweets(spark, small_dir).count()
    assert listing[("bronze", "objects")] == tables.bronze_objects(spark, small_dir).count()
    assert listing[("gold", "popular_hashtags_by_hour")] == queries.popular_hashtags_by_hour(spark, small_dir).count()
    assert {"listed_bronze", "listed_silver", "listed_gold"} <= {d.name for d in spark.catalog.listDatabases()}
    assert spark.sql("SELECT count(*) FROM listed_gold.hourly_activity_summary").first()[0] == listing[
        ("gold", "hourly_activity_summary")]


def test_layer_catalog_leaves_existing_tables_alone(spark, small_dir):
    from feedloom.plans import catalog

    spark.sql("CREATE DATABASE IF NOT EXISTS silver")
    spark.range(3).write.mode("overwrite").saveAsTable("silver.tweets")
    catalog.layer_catalog(spark, small_dir).collect()
    assert spark.table("silver.tweets").count() == 3


PANELS = [
    "volume_by_hour_of_day", "top_hashtags_today", "regional_activity_today", "sentiment_distribution_today",
    "top_users_by_engagement", "engagement_by_influence", "tweet_type_distribution", "trending_hashtags_24h",
    "language_performance_24h", "hourly_trending_hashtags",
]


def test_dashboard_values_equal_the_panels(spark, data_dir):
    from feedloom.plans import dashboards

    got = {(r.panel, r.label_1, r.label_2, r.label_3, r.metric): r.value for r in dashboards.dashboard_values(spark, data_dir, AS_OF).collect()}
    want = {}
    for name in PANELS:
        panel = getattr(queries, name)(spark, data_dir, as_of=AS_OF)
        labels = [F.col(c).cast("string").alias(c) if c not in dashboards.MEASURES else F.col(c) for c in panel.columns]
        for r in panel.select(*labels).collect():
            own = [r[c] for c in panel.columns if c not in dashboards.MEASURES]
            for metric in set(panel.columns) & set(dashboards.MEASURES):
                want[(name, *own, *[None] * (3 - len(own)), metric)] = r[metric]
    assert {k[0] for k in want} == set(PANELS)
    assert got == pytest.approx(want)
