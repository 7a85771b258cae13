"""Streaming jobs: the stream equals the batch, and a restart neither loses nor repeats records."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedloom.operators import cleaning, ingest
from feedloom.session import work_dir
from feedloom.sources import tables, topic
from feedloom.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    paths = jobs.StreamPaths(work_dir(spark, "stream-test"))
    jobs.run_post_pipeline(spark, data_dir, paths)
    return paths


def test_bronze_ingest_equals_batch_routing(spark, data_dir):
    landed = jobs.stream_ingest_bronze(spark, data_dir)
    batch = ingest.routed(tables.tweet_messages(spark, data_dir)).withColumnRenamed("value", "payload")
    cols = ["kafka_partition", "msg_offset", "tweet_id", "date", "hour", "payload"]
    assert _rows(landed, cols) == _rows(batch, cols)


def test_ingest_restart_lands_each_record_once(spark, data_dir):
    root = work_dir(spark, "restart-test")
    landing, paths = f"{root}/topic", jobs.StreamPaths(f"{root}/out")
    records = tables.tweet_messages(spark, data_dir)
    top = records.agg(F.max("msg_offset")).first()[0]
    cuts = [top // 3, 2 * top // 3, top + 1]
    lower = 0
    for i, cut in enumerate(cuts):
        part = records.where((F.col("msg_offset") >= lower) & (F.col("msg_offset") < cut))
        part.coalesce(1).write.parquet(f"{landing}/part={i}")
        jobs.start_bronze_ingest(topic.read_topic_stream(spark, landing), paths)
        lower = cut
    landed = jobs.read_bronze_landing(spark, paths)
    once = jobs.stream_ingest_bronze(spark, data_dir)
    cols = ["kafka_partition", "msg_offset", "tweet_id", "date", "hour", "payload"]
    assert landed.count() == landed.select("kafka_partition", "msg_offset").distinct().count()
    assert _rows(landed, cols) == _rows(once, cols)
    quarantined = spark.read.json(paths.quarantine)
    assert quarantined.count() == ingest.rejected(records).count()


def _batch_stream_posts(spark, data_dir):
    rows = cleaning.require_fields(ingest.bronze_table(tables.tweet_messages(spark, data_dir)))
    order = [F.col("ingested_at").asc(), F.col("kafka_partition").asc(), F.col("msg_offset").asc()]
    return cleaning.keep_first(rows, ["tweet_id"], order)


def test_streaming_silver_keeps_first_record_per_id(spark, data_dir, pipeline):
    got = jobs.read_stream_silver(spark, pipeline)
    want = _batch_stream_posts(spark, data_dir)
    cols = ["tweet_id", "kafka_partition", "msg_offset", "created_at"]
    assert _rows(got, cols) == _rows(want, cols)


def test_streaming_silver_rerun_appends_nothing(spark, data_dir, pipeline):
    before = jobs.read_stream_silver(spark, pipeline).count()
    replay = jobs.StreamPaths(pipeline.root)
    jobs.append_new_posts(replay.silver)(
        cleaning.require_fields(ingest.bronze_table(tables.tweet_messages(spark, data_dir))), 999
    )
    assert jobs.read_stream_silver(spark, pipeline).count() == before


def test_hashtag_counts_equal_batch(spark, data_dir, pipeline):
    got = jobs.read_hashtag_counts(spark, pipeline)
    posts = _batch_stream_posts(spark, data_dir)
    want = (
        posts.select(F.date_trunc("hour", "created_at").alias("hour"), F.explode("hashtags").alias("hashtag"))
        .groupBy("hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )
    cols = ["hour", "hashtag", "tweet_count"]
    assert _rows(got, cols) == _rows(want, cols)


def test_language_windows_equal_batch(spark, data_dir, pipeline):
    got = jobs.read_language_windows(spark, pipeline)
    posts = _batch_stream_posts(spark, data_dir)
    want = (
        posts.groupBy(F.window("created_at", "10 minutes", "5 minutes").alias("w"), "language")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "language", "tweet_count")
    )
    cols = ["window_start", "window_end", "language", "tweet_count"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.agg(F.sum("tweet_count")).first()[0] == 2 * posts.count()


def _alerts_at_once(spark, paths):
    counts = jobs.read_hashtag_counts(spark, paths)
    return jobs.full_history(jobs.spike_levels(counts), jobs.read_stream_silver(spark, paths))


def test_spike_alerts_equal_batch_rule(spark, pipeline):
    cols = ["hour", "hashtag", "tweet_count", "baseline"]
    assert _rows(jobs.read_alerts(spark, pipeline), cols) == _rows(_alerts_at_once(spark, pipeline), cols)


def test_spike_rule_on_built_counts(spark):
    h0 = dt.datetime(2026, 12, 1)
    rows = [(h0 + dt.timedelta(hours=i), "#a", 1) for i in range(30)] + [(h0 + dt.timedelta(hours=30), "#a", 25),
                                                                         (h0 + dt.timedelta(hours=5), "#b", 40)]
    counts = spark.createDataFrame(rows, "hour timestamp, hashtag string, tweet_count bigint")
    posts = spark.createDataFrame([(h0,), (h0 + dt.timedelta(days=1),)], "created_at timestamp")
    got = jobs.full_history(jobs.spike_levels(counts), posts).collect()
    assert [(r.hour, r.hashtag, r.tweet_count, r.baseline) for r in got] == [(h0 + dt.timedelta(hours=30), "#a", 25, 1.0)]


def arrive(spark, folder, posts, offset, arrived=dt.datetime(2026, 12, 4)):
    """Append made-up posts (creation time, tag) to the topic in ``folder``; returns the next offset."""
    schema = tables.tweet_messages(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").schema
    records = []
    for i, (created, tag) in enumerate(posts, offset):
        post = {"tweet_id": f"post-{i}", "text": "made up", "created_at": created, "hashtags": [tag], "user": {"user_id": f"u{i % 7}"}}
        record = {"msg_key": post["tweet_id"].encode(), "msg_value": json.dumps(post).encode(), "topic": "posts",
                  "kafka_partition": 0, "msg_offset": i, "arrived_at": arrived + dt.timedelta(seconds=i % 60)}
        records.append(tuple(record[c] for c in schema.fieldNames()))
    spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(f"{folder}/tweet_messages.parquet")
    return offset + len(posts)


def test_late_posts_change_alerts_over_several_runs(spark, tmp_path):
    """Posts arrive in three parts; a late one makes an earlier spike an alert."""
    spike, second = "2026-12-02T12:05:00", "2026-12-03T01:30:00"
    parts = [
        [("2026-12-02T00:10:00", "#other")] + [(spike, "#a")] * 25,
        [("2026-12-01T03:00:00", "#other")],
        [(spike, "#a")] * 2 + [(second, "#b")] * 30,
    ]
    expected = [[], [("#a", 25)], [("#a", 27), ("#b", 30)]]
    paths, offset = jobs.StreamPaths(work_dir(spark, "late-test")), 0
    for part, want in zip(parts, expected, strict=True):
        offset = arrive(spark, tmp_path, part, offset)
        jobs.run_post_pipeline(spark, str(tmp_path), paths)
        got = jobs.read_alerts(spark, paths)
        assert _rows(got, ["hashtag", "tweet_count"]) == want
        cols = ["hour", "hashtag", "tweet_count", "baseline"]
        assert _rows(got, cols) == _rows(_alerts_at_once(spark, paths), cols)


@pytest.mark.parametrize("every", [64, 2])
def test_one_wrong_clock_silences_no_later_post(spark, tmp_path, monkeypatch, every):
    """A post dated a year ahead arrives first; every table still counts all later ones, the wrong one included."""
    monkeypatch.setattr(jobs, "SUM_UP_EVERY", every)
    parts = [
        [("2027-12-02T12:05:00", "#a"), ("2026-12-01T03:00:00", "#a")],
        [("2026-12-02T12:05:00", "#a")] * 3,
        [("2026-12-02T12:20:00", "#a")] * 20 + [("2027-12-02T12:15:00", "#a")] * 24,
    ]
    paths, offset = jobs.StreamPaths(work_dir(spark, "clock-test")), 0
    for part in parts:
        offset = arrive(spark, tmp_path, part, offset)
        jobs.run_post_pipeline(spark, str(tmp_path), paths)
    posts = jobs.read_stream_silver(spark, paths)
    assert posts.count() == offset
    for got, want in [
        (jobs.read_hashtag_counts(spark, paths), jobs.hashtag_counts(posts)),
        (jobs.read_language_windows(spark, paths), jobs.language_windows(posts)),
        (jobs.read_alerts(spark, paths), _alerts_at_once(spark, paths)),
    ]:
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert _rows(jobs.read_alerts(spark, paths), ["tweet_count"]) == [(23,), (25,)]
    for path in (paths.hashtag_counts, paths.language_windows, paths.alerts):
        last = jobs.summed_up_to(spark, path)
        assert (last >= 0) == (every == 2)
        assert jobs.read_log(spark, path).where(f"batch_id < {last}").count() == 0


def test_topic_folder_lands_like_one_file(spark, small_dir, tmp_path):
    topic = spark.read.parquet(f"{small_dir}/tweet_messages.parquet")
    topic.repartition(4).write.parquet(f"{tmp_path}/tweet_messages.parquet")
    key = ["kafka_partition", "msg_offset"]
    one = jobs.stream_ingest_bronze(spark, small_dir).select(*key, "date", "payload")
    many = jobs.stream_ingest_bronze(spark, str(tmp_path)).select(*key, "date", "payload")
    assert one.count() > 0 and sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_the_caller_limits_the_records_of_a_batch(spark, small_dir, tmp_path):
    messages = tables.tweet_messages(spark, small_dir)
    copy = jobs.topic_source(spark, small_dir, f"{tmp_path}/copy", max_records=50)
    names = {"kafka_partition": "partition", "msg_offset": "offset"}
    assert _rows(copy, names.values()) == _rows(messages, names)
    sizes = []
    stream = jobs.in_parts(jobs.topic_records(spark, small_dir), f"{tmp_path}/again", 50)
    jobs.run_stream(
        stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", f"{tmp_path}/counts")
    )
    assert max(sizes) <= 50 and sum(sizes) == messages.count()
