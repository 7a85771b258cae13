"""Spread, cohorts, tag pairs, revisions, masking, payload fields and engagement against SQL and plain Python."""

from __future__ import annotations

import json
import os
import re
import time
from collections import defaultdict

import pytest
from compare import compare, duckdb_over
from pyspark.sql import functions as F

from feedloom.operators import audience, audience_sql, cleaning, models, payload_fields, sharing
from feedloom.plans import analytics
from feedloom.sources import tables


@pytest.mark.parametrize("name", ["post_spread", "author_cohorts", "hashtag_pairs", "metric_revisions"])
def test_matches_reference_sql(spark, data_dir, duck, odd_dir, name):
    sql = getattr(audience_sql, f"{name.upper()}_SQL")
    assert compare(getattr(analytics, name)(spark, data_dir), duck, sql) == []
    assert compare(getattr(analytics, name)(spark, odd_dir), duckdb_over(odd_dir), sql) == []


def test_a_version_is_silver_as_it_stood(spark, small_dir):
    silver = tables.silver_tweets(spark, small_dir)
    revisions = audience.metric_revisions(silver)
    row = revisions.orderBy(F.desc("version"), F.desc("posts")).first()
    then = audience.silver_as_of(silver, row.version).where(F.to_date("created_at") == F.lit(row.day))
    assert then.count() == row.posts and then.select("user_id").distinct().where("user_id IS NOT NULL").count() == row.unique_users


def test_masked_posts(spark, small_dir, caplog):
    posts = cleaning.silver_posts(tables.silver_tweets(spark, small_dir))
    secret = sharing.Secret("made up for this test")
    masked = sharing.masked_posts(posts, secret)
    assert "made up" not in masked._jdf.queryExecution().toString() + repr(secret) + caplog.text
    got = {r.tweet_id: r for r in masked.collect()}
    names = {}
    for p in posts.collect():
        m = got.pop(p.tweet_id)
        for c, own in sharing.AUTHOR_COLUMNS.items():
            assert (m[c] is None) == (p[own] is None)
            assert names.setdefault(p[own], m[c]) == m[c]
        assert m.text == re.sub("@[A-Za-z0-9_]+", "@user", p.text) and m.created_at == p.created_at
        assert m.mention_count == (None if p.mentions is None else len(p.mentions))
    assert not got and len(set(names.values())) == len(names)
    other = sharing.Secret("another")
    assert all(secret.pseudonym(k) == v != other.pseudonym(k) for k, v in names.items() if k)


def test_payload_fields(spark, small_dir):
    objects = tables.bronze_objects(spark, small_dir).select("body", "last_modified").collect()
    # made-up payloads
    odd = ['{"a":{"b":[1,2.5,null,{"c":"x"}]},"text":5,"user":{"user_id":"1","age":3}}', "[1]", "{", '{"x":NaN}', '{"n":1e5,"n.m":-0}', "{} x"]
    rows = [(r.body, r.last_modified) for r in objects] + [(x, objects[0].last_modified) for x in odd]
    want = defaultdict(int)

    def walk(path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null"}[type(value)]
        yield path, kind
        for key, x in value.items() if isinstance(value, dict) else ():
            yield from walk(f"{path}.{key}", x)
        for x in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", x)

    for body, _ in rows:
        try:
            whole = json.loads(body, parse_constant=int)
            fields = {f for k, v in whole.items() for f in walk(k, v)} if isinstance(whole, dict) else {("", "invalid")}
        except ValueError:
            fields = {("", "invalid")}
        for f in fields:
            want[f] += 1
    found = payload_fields.payload_fields(spark.createDataFrame(rows, "body string, last_modified timestamp").repartition(3)).collect()
    assert {(r.path, r.json_type): r.objects for r in found} == want
    status = {(r.path, r.json_type): r.status for r in found}
    assert status["text", "integer"] == "retyped" and status["text", "string"] == status["hashtags[]", "string"] == "known"
    assert status["a.b[].c", "string"] == status["user.age", "integer"] == "new" and status["", "invalid"] is None
    assert min(r.first_seen for r in found) == min(at for _, at in rows)


def test_engagement_follows_what_is_known(spark, data_dir):
    """In the second case the posts' likes are made up from followers and media; where nothing helps, the mean is predicted."""
    posts = cleaning.silver_posts(tables.silver_tweets(spark, data_dir)).where("like_count + retweet_count + reply_count + quote_count >= 0")
    likes = F.expr("cast(sqrt(coalesce(followers_count, 0)) * if(has_media, 50, 2) as bigint)")
    for rows, share in ((posts, 1.1), (posts.withColumn("like_count", likes + F.col("retweet_count") % 7), 0.5)):
        found = models.predict_engagement(rows, "2026-12-15")
        assert found.count() == rows.where("created_at >= '2026-12-15'").count()
        log = [F.log1p(F.greatest(c, F.lit(0)).cast("double")).alias(c) for c in ("total_engagement", "predicted_engagement")]
        error = F.avg(F.pow(F.col("total_engagement") - F.col("predicted_engagement"), 2))
        error, spread = found.select(*log).agg(error, F.var_pop("total_engagement")).first()
        assert error < share * spread


def test_forecast_hours_in_any_time_zone(spark, small_dir, monkeypatch):
    want = sorted(map(tuple, analytics.volume_forecast_hourly(spark, small_dir).select(F.col("hour").cast("string"), "forecast").collect()))
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = sorted(map(tuple, analytics.volume_forecast_hourly(spark, small_dir).select(F.col("hour").cast("string"), "forecast").collect()))
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == want and got[0][0] == "2026-12-22 00:00:00" and "TZ" not in os.environ or os.environ["TZ"] != "America/New_York"
