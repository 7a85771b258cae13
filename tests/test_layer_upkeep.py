"""Lasting views over the layers, and the compaction of stored Silver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedloom.operators import cleaning, gold, ingest
from feedloom.plans import compaction, layer_views
from feedloom.schemas import SILVER_STORED_COLUMNS
from feedloom.session import work_dir
from feedloom.sources import stores, tables


def rows(df):
    return sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in df.collect())


def test_a_second_session_finds_all_views(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS gold")
    spark.range(3).write.mode("overwrite").saveAsTable("gold.someone_elses")
    described = {(r.layer, r.view_name, r.column_name): r for r in layer_views.lasting_layer_views(spark, small_dir).collect()}
    assert rows(layer_views.lasting_layer_views(spark, small_dir)) == sorted(str([*r]) for r in described.values())
    later = spark.newSession()
    later.conf.set("spark.sql.session.timeZone", "UTC")
    assert later.table("gold.someone_elses").count() == 3
    posts = cleaning.silver_posts(tables.silver_tweets(spark, small_dir))
    wanted = {
        "bronze.tweets_view": ingest.bronze_view(tables.tweet_messages(spark, small_dir)).drop(*ingest.RECORD_ID),
        "silver.tweets_view": cleaning.silver_view(posts),
        "gold.popular_hashtags_view": gold.popular_hashtags_view(gold.popular_hashtags_by_hour(posts)),
        "gold.active_users_view": gold.active_users_view(gold.active_users_by_day(posts)),
        "gold.regional_activity_view": gold.regional_activity_view(gold.tweet_volume_by_region(posts)),
        "gold.language_metrics_view": gold.language_metrics_view(gold.tweet_metrics_by_language(posts)),
    }
    for name, want in wanted.items():
        view = later.table(name)
        assert set(view.columns) == set(want.columns), name
        assert rows(view) == rows(want.select(*view.columns)), name
        layer, short = name.split(".")
        one = described[layer, short, view.columns[2]]
        assert (one.position, one.row_count, one.filled) == (3, want.count(), want.where(F.col(view.columns[2]).isNotNull()).count())


@pytest.fixture
def stored_silver(spark, small_dir):
    path, table = f"{work_dir(spark, 'silver')}/silver", "silver_to_compact"
    stores.append_silver(tables.silver_tweets(spark, small_dir), path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {table}")
    yield table
    spark.sql(f"DROP TABLE {table}")


def test_compaction_keeps_each_post_once(spark, small_dir, stored_silver):
    before = tables.silver_tweets(spark, small_dir)
    locations = lambda: {f.rsplit("/", 1)[0] for f in spark.table(stored_silver).inputFiles()}
    old = locations()
    removed = compaction.compact_silver(spark, stored_silver, work_dir(spark, "compacted"))
    after = compaction.compacted_posts(spark, stored_silver, removed)
    assert rows(spark.table(stored_silver).select(*SILVER_STORED_COLUMNS)) == rows(cleaning.silver_posts(before).select(*SILVER_STORED_COLUMNS))
    assert after.count() + after.agg(F.sum("copies_removed")).first()[0] == before.count()
    assert old & locations() and locations() - old  # only partitions with copies are written anew
    now = locations()
    assert compaction.compact_silver(spark, stored_silver, work_dir(spark, "compacted")).count() == 0 and locations() == now


def test_a_compaction_that_breaks_off_loses_no_post(spark, small_dir, stored_silver, monkeypatch):
    kind = type(spark)
    run, done = kind.sql, []

    def breaks(session, text, *args, **options):
        if text.startswith("ALTER"):
            done.append(text)
            if len(done) == 3:
                raise RuntimeError("stopped")
        return run(session, text, *args, **options)

    posts = {r[0] for r in tables.silver_tweets(spark, small_dir).select("tweet_id").collect()}
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(kind, "sql", breaks)
        compaction.compact_silver(spark, stored_silver, work_dir(spark, "compacted"))
    assert {r[0] for r in spark.table(stored_silver).select("tweet_id").collect()} == posts
    compaction.compact_silver(spark, stored_silver, work_dir(spark, "compacted"))
    assert sorted(r[0] for r in spark.table(stored_silver).select("tweet_id").collect()) == sorted(posts)
