"""Post lineage, layer health, profile history and retention, against plain Python over the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

from pyspark.sql import functions as F

from feedloom.operators import ingest, profiles
from feedloom.plans import analytics, jobs
from feedloom.sources import tables
from feedloom.streaming import jobs as streams


def test_lineage_counts_every_row(spark, small_dir):
    got = {r.tweet_id: r for r in analytics.post_lineage(spark, small_dir).collect()}
    silver = Counter(r[0] for r in tables.silver_tweets(spark, small_dir).select("tweet_id").collect())
    topic = Counter(r[0] for r in ingest.routed(tables.tweet_messages(spark, small_dir)).select("tweet_id").collect())
    topic.pop(None, None)
    assert {k: r.silver_count for k, r in got.items() if r.silver_count} == silver
    assert {k: r.topic_count for k, r in got.items() if r.topic_count} == topic
    for r in got.values():
        assert (r.first_processed is None) == (r.silver_count == 0) and (r.first_landed is None) == (r.bronze_count == 0)
        assert r.last_layer == ("silver" if r.silver_count else "bronze" if r.bronze_count else "topic")


def test_layer_health_sums_to_the_tables(spark, small_dir):
    rows = analytics.layer_health_hourly(spark, small_dir).collect()
    total, faulty, size = Counter(), Counter(), Counter()
    for r in rows:
        total[r.layer] += r.records
        faulty[r.layer] += r.faulty
        size[r.layer] += r.size_bytes or 0
    messages, objects = tables.tweet_messages(spark, small_dir), tables.bronze_objects(spark, small_dir)
    assert total == {"topic": messages.count(), "bronze": objects.count(), "silver": tables.silver_tweets(spark, small_dir).count()}
    assert faulty["topic"] == ingest.rejected(messages).count() and faulty["silver"] == 0 < faulty["bronze"]
    assert size["bronze"] == objects.agg(F.sum("size_bytes")).first()[0] and size["silver"] == 0
    assert all(r.size_bytes is None for r in rows if r.layer == "silver")


def test_profile_history_on_built_posts(spark):
    """Authors made up for the test: one is renamed and back within an hour and across hours, one has no name."""
    times = ["2026-12-01 10:00:00", "2026-12-01 10:20:00", "2026-12-01 10:40:00", "2026-12-01 11:00:00", "2026-12-02 09:00:00", "2026-12-02 09:00:00"]
    names = ["old", "new", "new", "new", "old", "old"]
    posts = [(f"p{i}", "ann", t, n, i * 10 if i != 5 else None) for i, (t, n) in enumerate(zip(times, names, strict=True))]
    posts += [("q1", "bob", times[0], None, 1), ("q2", "bob", times[4], None, 2), ("r", None, times[0], "nobody", 3)]
    df = spark.createDataFrame(posts, "tweet_id string, user_id string, created_at string, username string, followers_count long")
    df = df.withColumn("created_at", F.to_timestamp("created_at"))
    df = df.select("*", *[F.lit(None).cast("boolean" if c == "verified" else "string").alias(c) for c in profiles.PROFILE[1:]])
    got = profiles.author_profile_history(df).withColumns({c: F.col(c).cast("string") for c in ("valid_from", "valid_to")}).collect()
    assert sorted((r.user_id, r.version, r.username, r.valid_from, r.valid_to, r.post_count, r.followers_count) for r in got) == [
        ("ann", 1, "old", times[0], times[1], 1, 0),
        ("ann", 2, "new", times[1], times[4], 3, 30),
        ("ann", 3, "old", times[4], None, 2, None),
        ("bob", 1, None, times[0], None, 2, 2),
    ]


def test_profile_history_of_stored_posts(spark, small_dir):
    posts = defaultdict(list)
    rows = tables.silver_tweets(spark, small_dir).dropDuplicates(["tweet_id"]).where("user_id is not null")
    for r in rows.select("user_id", "created_at", "tweet_id", *profiles.PROFILE).collect():
        posts[r.user_id].append(r)
    want = set()
    for user, own in posts.items():
        own.sort(key=lambda r: (r.created_at, r.tweet_id))
        for version, (_, run) in enumerate(groupby(own, key=lambda r: r[3:]), 1):
            run = list(run)
            want.add((user, version, run[0].created_at, len(run)))
    got = analytics.author_profile_history(spark, small_dir).select("user_id", "version", "valid_from", "post_count")
    assert set(map(tuple, got.collect())) == want


def test_gold_retention_keeps_whole_dates(spark, small_dir):
    rows = jobs.gold_retention(spark, small_dir, as_of="2027-10-31 12:30:00").withColumn("day", F.to_date("bucket").cast("string")).collect()
    assert len({r.table_name for r in rows}) == 5
    assert {r.kept for r in rows} == {True, False}
    assert all(r.kept == (r.day >= "2026-10-31") for r in rows)


def test_topic_source_copies_every_record(spark, small_dir):
    stored = tables.tweet_messages(spark, small_dir).select("msg_key", "msg_value", "topic", "kafka_partition", "msg_offset", "arrived_at")
    got = streams.topic_source(spark, small_dir)
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert Counter(map(str, got.collect())) == Counter(map(str, stored.toDF(*got.columns).collect()))
