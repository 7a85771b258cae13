"""Edge cases of the column rules, on small rows built by the tests.

The payloads and posts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators import cleaning, gold, ingest, reports
from feedloom.schemas import MESSAGE_SCHEMA, SILVER_STORED_SCHEMA

ARRIVED = dt.datetime(2026, 12, 1, 7, 5, 9)


def messages(spark, values, keys=None):
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        key = None if keys is None else keys[i]
        rows.append((key, raw, "posts", 0, i, ARRIVED))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def bronze(spark, bodies):
    rows = [(f"date=2026-12-01/hour=07/tweet_{i}_070509.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_key string, body string")


def test_validation_reasons(spark):
    values = [None, b"", "   ", "{}", " { } ", "[]", "null", "false", "0", "0.0", '""', "[1]", "5", '"text"',
              "true", "{bad", '{"tweet_id": "a"', "{'a': 1}", '{"x": 1}', ' {"tweet_id": "t1"} ', '{"a":1} junk']
    got = [
        (r.status, r.reason)
        for r in ingest.validate_messages(messages(spark, values)).orderBy("msg_offset").collect()
    ]
    want = [("rejected", "empty")] * 2 + [("rejected", "malformed")] + [("rejected", "empty")] * 8 + [
        ("rejected", "not_object")
    ] * 4 + [("rejected", "malformed")] * 3 + [("accepted", None)] * 2 + [("rejected", "malformed")]
    assert got == want


def test_accepted_plus_rejected_is_input(spark, data_dir):
    from feedloom.sources import tables

    msgs = tables.tweet_messages(spark, data_dir)
    v = ingest.validate_messages(msgs)
    assert ingest.accepted(msgs).count() + ingest.rejected(msgs).count() == msgs.count() == v.count()


def test_partition_date_rules(spark):
    payloads = [
        {"tweet_id": "a", "created_at": "2024-01-15T23:30:00-05:00"},
        {"tweet_id": "b", "created_at": "2026-11-30T10:00:00Z"},
        {"tweet_id": "c", "created_at": "2026-11-30T10:00:00.123456"},
        {"tweet_id": "d", "created_at": "2026"},
        {"tweet_id": "e", "created_at": 1798372987},
        {"tweet_id": "f"},
        {"tweet_id": "g", "created_at": "not-a-date"},
        {"tweet_id": "h", "created_at": "2026-02-30T10:00:00"},
    ]
    df = ingest.with_routing(ingest.accepted(messages(spark, [json.dumps(p) for p in payloads])))
    got = {r.tweet_id: (r.date, r.used_fallback, r.event_time) for r in df.collect()}
    assert got["a"][:2] == (dt.date(2024, 1, 15), False)
    assert got["a"][2] == dt.datetime(2024, 1, 16, 4, 30)
    assert got["b"][:2] == (dt.date(2026, 11, 30), False)
    assert got["c"][2] == dt.datetime(2026, 11, 30, 10, 0, 0, 123456)
    for k in "defgh":
        assert got[k][:2] == (ARRIVED.date(), True)


def test_landing_key(spark):
    payloads = ['{"tweet_id": "abc", "created_at": "2026-11-30T23:59:00+02:00"}', '{"text": "no id"}',
                '{"tweet_id": "", "text": "empty id"}']
    keys = [r.object_key for r in ingest.routed(messages(spark, payloads)).orderBy("msg_offset").collect()]
    millis = int(ARRIVED.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert keys == [
        "date=2026-11-30/hour=07/tweet_abc_070509.json",
        f"date=2026-12-01/hour=07/tweet_{millis}_070509.json",
        f"date=2026-12-01/hour=07/tweet_{millis}_070509.json",
    ]


def test_cast_rules(spark):
    bodies = [
        json.dumps({"tweet_id": "a", "like_count": "12", "retweet_count": 1.9, "reply_count": "many",
                    "quote_count": "-3.7", "engagement_score": "99999999999", "sentiment_score": "0.25",
                    "is_quote": "true", "has_url": True, "reach_estimate": 1e30}),
        json.dumps({"tweet_id": 5, "text": ["x"], "user": "nobody", "hashtags": "#one"}),
        json.dumps({"tweet_id": "c", "user": {"user_id": "u1", "followers_count": "10", "verified": False,
                                              "location": None, "created_at": "2020-01-01T00:00:00"}}),
    ]
    rows = {r.object_key[-20:]: r for r in cleaning.cast_payload(bronze(spark, bodies), keep=["object_key"]).collect()}
    a, b, c = sorted(rows.values(), key=lambda r: r.object_key)
    assert (a.like_count, a.retweet_count, a.reply_count, a.quote_count) == (12, 1, None, -3)
    assert a.engagement_score is None and a.reach_estimate is None
    assert a.sentiment_score == 0.25 and a.is_quote is None and a.has_url is True
    assert b.tweet_id is None and b.text is None and b.hashtags is None
    assert b.user_id is None and b.followers_count is None
    assert (c.user_id, c.followers_count, c.verified, c.user_location) == ("u1", 10, False, None)
    assert all(getattr(c, f) is None for f in ["original_tweet_id", "original_user_id", "quoted_text"])


def test_references_flatten(spark):
    body = json.dumps({"tweet_id": "q", "quoted_tweet_id": "p", "quoted_user": {"user_id": "u9"},
                       "quoted_text": "hello", "reply_to_user": "not an object"})
    r = cleaning.cast_payload(bronze(spark, [body]), keep=[]).first()
    assert (r.quoted_tweet_id, r.quoted_user_id, r.quoted_text, r.reply_to_user_id) == ("p", "u9", "hello", None)


def test_require_and_dedup(spark):
    bodies = [
        json.dumps({"tweet_id": "x", "text": "", "created_at": "2026-12-01T10:00:00"}),
        json.dumps({"tweet_id": "x", "text": "later", "created_at": "2026-12-01T11:00:00"}),
        json.dumps({"tweet_id": "X", "text": "upper", "created_at": "2026-12-01T09:00:00"}),
        json.dumps({"tweet_id": "y", "text": None, "created_at": "2026-12-01T10:00:00"}),
        json.dumps({"tweet_id": "", "text": "t", "created_at": "2026-12-01T10:00:00"}),
        json.dumps({"x": 3}),
    ]
    rows = cleaning.silver_table(bronze(spark, bodies), "2026-12-29 12:30:00").collect()
    got = {r.tweet_id: r.text for r in rows}
    assert got == {"x": "", "X": "upper", "": "t"}
    assert {r.processing_date for r in rows} == {dt.date(2026, 12, 29)}


def _silver_rows(spark, rows):
    base = {f.name: None for f in SILVER_STORED_SCHEMA.fields}
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[f.name] for f in SILVER_STORED_SCHEMA.fields))
    return spark.createDataFrame(full, SILVER_STORED_SCHEMA)


def test_tiers_and_thresholds(spark):
    rows = []
    for i, (s, f, eng) in enumerate([(0.1, None, None), (-0.1, 9999, 100), (None, 10000, 101), (0.101, 99999, 1000),
                                     (-0.101, 100000, 1001)]):
        rows.append({"tweet_id": f"t{i}", "text": "😀", "sentiment_score": s, "followers_count": f,
                     "retweet_count": eng, "like_count": 0, "reply_count": 0, "quote_count": 0})
    view = cleaning.silver_view(_silver_rows(spark, rows)).orderBy("tweet_id").collect()
    assert [r.sentiment_category for r in view] == ["neutral", "neutral", "neutral", "positive", "negative"]
    assert [r.influence_level for r in view] == ["Low Influence", "Low Influence", "Medium Influence",
                                                  "Medium Influence", "High Influence"]
    assert [r.engagement_level for r in view] == ["Regular", "Regular", "Popular", "Popular", "Viral"]
    assert [r.text_length for r in view] == [1] * 5
    assert view[0].total_engagement is None


def test_golden_seed(spark):
    """Three made-up posts in one hour whose Gold rows are worked out by hand."""
    hour = dt.datetime(2024, 1, 15, 10, 0)
    seed = [
        ("tweet_001", "original", "US", 48, ["innovation", "tech"], (50, 200, 10, 5), 0.8, 265, "user_001",
         "techcompany", 10000),
        ("tweet_002", "original", "CA", 39, ["sunshine", "happy"], (5, 25, 2, 1), 0.9, 33, "user_002", "weatherfan",
         1000),
        ("tweet_003", "retweet", "UK", 65, ["innovation", "tech"], (0, 15, 0, 0), 0.8, 15, "user_003", "techfan", 500),
    ]
    rows = [
        {"tweet_id": t, "text": "x" * n, "created_at": hour + dt.timedelta(minutes=i), "tweet_type": ty,
         "language": "en", "region": reg, "hashtags": tags, "retweet_count": c[0], "like_count": c[1],
         "reply_count": c[2], "quote_count": c[3], "sentiment_score": s, "engagement_score": e, "user_id": u,
         "username": un, "followers_count": fol, "processed_at": hour, "processing_date": hour.date()}
        for i, (t, ty, reg, n, tags, c, s, e, u, un, fol) in enumerate(seed)
    ]
    posts = cleaning.silver_posts(_silver_rows(spark, rows))
    g5 = {r.hashtag: r for r in gold.popular_hashtags_by_hour(posts).collect()}
    assert (g5["innovation"].tweet_count, g5["innovation"].unique_mentions, g5["innovation"].total_engagement) == (
        2, 2, 280)
    assert g5["happy"].total_engagement == 33 and g5["innovation"].avg_sentiment == pytest.approx(0.8)
    g8 = gold.tweet_metrics_by_language(posts).first()
    assert (g8.tweet_count, g8.unique_users) == (3, 3)
    assert round(g8.avg_tweet_length, 2) == 50.67 and round(g8.avg_engagement, 2) == 104.33
    g9 = gold.hourly_activity_summary(posts).first()
    assert (g9.total_tweets, g9.unique_users, g9.total_engagement, g9.top_hashtag, g9.top_region) == (
        3, 3, 313, "innovation", "US")
    assert round(g9.avg_sentiment, 2) == 0.83
    views = {r.influence_level for r in cleaning.silver_view(posts).collect()}
    assert views == {"Medium Influence", "Low Influence"}


def test_hashtag_explode_rules(spark):
    rows = [{"tweet_id": "a", "hashtags": None}, {"tweet_id": "b", "hashtags": []},
            {"tweet_id": "c", "hashtags": ["a", "a"]}, {"tweet_id": "d", "hashtags": ["A", "#a"]}]
    ex = cleaning.explode_hashtags(_silver_rows(spark, rows), keep=["tweet_id"]).collect()
    assert sorted((r.tweet_id, r.pos, r.hashtag) for r in ex) == [("c", 0, "a"), ("c", 1, "a"), ("d", 0, "A"),
                                                                  ("d", 1, "#a")]


def test_null_region_group_and_empty_tag_hour(spark):
    h = dt.datetime(2026, 12, 1, 5, 0)
    rows = [{"tweet_id": "a", "created_at": h, "region": None, "language": "en", "hashtags": None},
            {"tweet_id": "b", "created_at": h + dt.timedelta(hours=1), "region": "EU", "hashtags": ["x"],
             "language": "en"}]
    posts = _silver_rows(spark, rows)
    rc = {r.region: r.unique_regions for r in gold.region_counts_hourly(posts).collect()}
    assert rc == {None: 0, "EU": 1}
    summary = {r.hour: r for r in gold.hourly_activity_summary(posts).collect()}
    assert summary[h].top_hashtag is None and summary[h].top_region is None
    assert summary[h + dt.timedelta(hours=1)].top_hashtag == "x"


def test_engagement_score_vs_total_engagement(spark):
    rows = [{"tweet_id": "a", "created_at": dt.datetime(2026, 12, 29, 1), "engagement_score": 1, "retweet_count": 50,
             "like_count": 0, "reply_count": 0, "quote_count": 0, "username": "u", "language": "en",
             "processed_at": dt.datetime(2026, 12, 29, 2), "processing_date": dt.date(2026, 12, 29)}]
    silver = _silver_rows(spark, rows)
    assert gold.tweet_metrics_by_language(silver).first().avg_engagement == 1
    today = cleaning.todays_posts(silver, "2026-12-29 12:30:00")
    assert reports.top_users_by_engagement(today).first().avg_engagement == 50


def test_six_tied_tags_keep_first_five_by_name(spark):
    h = dt.datetime(2026, 12, 29, 3)
    rows = [{"tweet_id": "a", "created_at": h, "hashtags": ["f", "e", "d", "c", "b", "a"]}]
    view = gold.popular_hashtags_view(gold.popular_hashtags_by_hour(_silver_rows(spark, rows)))
    top = reports.hourly_trending_hashtags(view, "2026-12-29 12:30:00").collect()
    assert sorted(r.hashtag for r in top) == ["a", "b", "c", "d", "e"]


def test_last_24_hours_leaves_out_partial_bucket(spark):
    rows = [{"tweet_id": "a", "created_at": dt.datetime(2026, 12, 28, 12, 10), "hashtags": ["old"]},
            {"tweet_id": "b", "created_at": dt.datetime(2026, 12, 28, 13, 10), "hashtags": ["new"]}]
    view = gold.popular_hashtags_view(gold.popular_hashtags_by_hour(_silver_rows(spark, rows)))
    got = [r.hashtag for r in reports.trending_hashtags_24h(view, "2026-12-29 12:30:00").collect()]
    assert got == ["new"]


def test_unweighted_mean_of_hourly_means(spark):
    h = dt.datetime(2026, 12, 29, 1)
    rows = [{"tweet_id": "p", "created_at": h, "language": "en", "sentiment_score": 1.0}] + [
        {"tweet_id": f"z{i}", "created_at": h + dt.timedelta(hours=1), "language": "en", "sentiment_score": 0.0}
        for i in range(9)
    ]
    view = gold.language_metrics_view(gold.tweet_metrics_by_language(_silver_rows(spark, rows)))
    r = reports.language_performance_24h(view, "2026-12-29 12:30:00").first()
    assert r.total_tweets == 10 and r.overall_sentiment == pytest.approx(0.5)


def test_earliest_processed_copy_decides_today(spark):
    rows = [
        {"tweet_id": "a", "processed_at": dt.datetime(2026, 12, 27, 1), "processing_date": dt.date(2026, 12, 27)},
        {"tweet_id": "a", "processed_at": dt.datetime(2026, 12, 29, 1), "processing_date": dt.date(2026, 12, 29)},
        {"tweet_id": "b", "processed_at": dt.datetime(2026, 12, 29, 1), "processing_date": dt.date(2026, 12, 29)},
        {"tweet_id": "b", "processed_at": dt.datetime(2026, 12, 29, 1), "processing_date": dt.date(2026, 12, 29)},
    ]
    today = cleaning.todays_posts(_silver_rows(spark, rows), "2026-12-29 12:30:00")
    assert [r.tweet_id for r in today.collect()] == ["b"]


def test_ranks_run_without_gaps(spark, data_dir):
    from feedloom.plans import queries

    view = queries.popular_hashtags_view(spark, data_dir)
    bad = (
        view.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n"), F.max("rank_in_hour").alias("m"), F.count_distinct("rank_in_hour").alias("d"))
        .where("n != m OR n != d")
    )
    assert bad.count() == 0


def test_gold_counts_sum_to_posts(spark, data_dir):
    from feedloom.plans import queries

    posts = queries._posts(spark, data_dir).count()
    for name in ["tweet_volume_by_region", "tweet_metrics_by_language", "hourly_activity_summary"]:
        df = getattr(queries, name)(spark, data_dir)
        col = "total_tweets" if name == "hourly_activity_summary" else "tweet_count"
        assert df.agg(F.sum(col)).first()[0] == posts
    assert queries.sentiment_distribution_all(spark, data_dir).agg(F.sum("count")).first()[0] == posts


def test_numeric_string_types_are_stable(spark):
    body = json.dumps({"tweet_id": "a", "text": "t", "created_at": "2026-12-01T00:00:00"})
    schema = cleaning.silver_table(bronze(spark, [body])).schema
    types = {f.name: f.dataType for f in schema.fields}
    assert types["text_length"] == T.IntegerType() and types["total_engagement"] == T.LongType()


def test_validation_survives_any_bytes(spark):
    from feedloom.operators import ingest
    from feedloom.session import configure

    configure(spark)
    # made-up record values, some deliberately broken
    values = {
        b'{"a":"\xe6\x97': "malformed", b'{"a":1}}': "malformed", b'{"a":1} {"b":2}': "malformed", b'{"a":1} x}': "malformed",
        b"[1]]": "malformed", b'"a" "b"': "malformed", b'1},{"b":2': "malformed", b'{"a":1,"a":2}': None, b' {"a":null}\n': None,
        b"[1]": "not_object", b"null": "empty", b"": "empty", b"{}": "empty",
    }
    rows = [(None, bytearray(v), "t", 0, i, None) for i, v in enumerate(values)]
    schema = "msg_key binary, msg_value binary, topic string, kafka_partition int, msg_offset long, arrived_at timestamp"
    df = spark.createDataFrame(rows, schema)
    got = {r.msg_offset: r.reason for r in ingest.validate_messages(df).collect()}
    assert got == dict(enumerate(values.values()))
    assert ingest.decode_messages(df).where("is_object").count() == 3


def test_casts_keep_only_strings_and_decimal_numbers(spark):
    from feedloom.operators import cleaning

    bodies = ['{"hashtags":["a",5],"sentiment_score":"0x1p3"}', '{"hashtags":["a",null],"sentiment_score":" 0.5 "}', '{"hashtags":[],"sentiment_score":"NaN"}', '{"hashtags":"a","sentiment_score":-1e-1}']
    rows = cleaning.cast_payload(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert [r.hashtags for r in rows] == [None, ["a", None], [], None]
    assert [r.sentiment_score for r in rows] == [None, 0.5, None, -0.1]
