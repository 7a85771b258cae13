"""The continuous job: every layer equals a batch run, however the topic is divided and wherever the job breaks off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from test_streaming import arrive

from feedloom.operators import cleaning, gold, ingest
from feedloom.session import work_dir
from feedloom.sources import tables, topic
from feedloom.streaming import jobs, layers


def rows(df):
    return sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in df.collect())


def posts_at_once(spark, messages):
    return cleaning.keep_first(cleaning.require_fields(ingest.bronze_table(messages)), ["tweet_id"], jobs.stream_order())


def assert_layers_equal_batch(spark, paths, messages):
    posts = posts_at_once(spark, messages).cache()
    assert rows(layers.read_posts(spark, paths).select("tweet_id", "msg_offset")) == rows(posts.select("tweet_id", "msg_offset"))
    for name, (build, _) in gold.GOLD_TABLES.items():
        want = build(posts)
        assert rows(layers.read_gold(spark, paths, name).select(*want.columns)) == rows(want), name
    landed = jobs.read_bronze_landing(spark, paths)
    assert rows(landed.select(*ingest.RECORD_ID)) == rows(ingest.accepted(messages).select(*ingest.RECORD_ID))
    assert spark.read.json(paths.quarantine).count() == ingest.rejected(messages).count()


def test_three_parts_equal_one_batch(spark, small_dir, monkeypatch):
    monkeypatch.setattr(layers, "WHOLE_EVERY", 2)
    messages = tables.tweet_messages(spark, small_dir)
    landing = work_dir(spark, "topic")
    paths = layers.LayerPaths(work_dir(spark, "layers"))
    for part in range(4):
        messages.where(F.col("msg_offset") % 4 == part).coalesce(1).write.parquet(f"{landing}/part={part}")
        layers.start_layers(topic.read_topic_stream(spark, landing), paths)
    first = cleaning.keep_first(
        cleaning.require_fields(ingest.bronze_table(messages)), ["tweet_id"], [F.col("msg_offset") % 4, *jobs.stream_order()]
    )
    assert layers.finished_batches(spark, paths) == (3, 2)
    got = layers.read_gold(spark, paths, "hourly_activity_summary")
    assert rows(got) == rows(gold.hourly_activity_summary(first)) and got.agg(F.sum("total_tweets")).first()[0] == first.count()
    assert messages.count() == jobs.read_bronze_landing(spark, paths).count() + spark.read.json(paths.quarantine).count()


def test_a_broken_batch_is_repeated_whole(spark, tmp_path, monkeypatch):
    """Posts made up for the test; the second batch breaks off after two Gold tables, and the third brings a late post."""
    paths = layers.LayerPaths(work_dir(spark, "layers"))
    read = lambda: jobs.topic_records(spark, str(tmp_path))
    offset = arrive(spark, tmp_path, [("2026-12-01T03:00:00", "#a")] * 3 + [("2026-12-01T04:00:00", "#b")], 0)
    layers.start_layers(read(), paths)
    before = {name: rows(layers.read_gold(spark, paths, name)) for name in gold.GOLD_TABLES}

    store, broken = layers.store_batch, []

    def breaks(df, path, *args, **options):
        if path.endswith("tweet_volume_by_region"):
            broken.append(path)
            raise RuntimeError("the executor is gone")
        store(df, path, *args, **options)

    offset = arrive(spark, tmp_path, [("2026-12-01T04:10:00", "#a"), ("2027-12-01T04:10:00", "#a")], offset)
    with monkeypatch.context() as m, pytest.raises(Exception, match="the executor is gone"):
        m.setattr(layers, "store_batch", breaks)
        layers.start_layers(read(), paths)
    assert broken and {name: rows(layers.read_gold(spark, paths, name)) for name in gold.GOLD_TABLES} == before

    arrive(spark, tmp_path, [("2026-09-01T04:10:00", "#late")], offset)
    layers.start_layers(read(), paths)
    assert_layers_equal_batch(spark, paths, tables.tweet_messages(spark, str(tmp_path)))


def test_whole_topic_equals_batch(spark, data_dir):
    root = work_dir(spark, "layers")
    got = layers.streaming_layers(spark, data_dir, root)
    assert got.columns[0] == "hour" and got.count() > 0
    assert_layers_equal_batch(spark, layers.LayerPaths(root), tables.tweet_messages(spark, data_dir))
