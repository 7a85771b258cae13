"""Hot keys: one post id re-appended many times and one account and tag on a large share of the posts.

The Silver rows below are made up for the test.  Results must still match
the reference SQL, and the plans must combine map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from compare import compare
from feedloom.operators import gold_sql
from feedloom.plans import queries
from feedloom.schemas import SILVER_STORED_SCHEMA
from feedloom.session import work_dir

AS_OF = "2026-12-29 12:30:00"


@pytest.fixture(scope="module")
def hot_dir(spark):
    base = {f.name: None for f in SILVER_STORED_SCHEMA.fields}
    start = dt.datetime(2026, 12, 29, 3)
    rows = []
    for i in range(600):
        hot = i % 3 == 0
        processed = dt.datetime(2026, 12, 27 + (i % 3), 1, i % 60)
        rows.append({
            **base,
            "tweet_id": "hot-post" if i < 200 else f"p{i}",
            "text": f"post {i}",
            "created_at": start + dt.timedelta(minutes=i % 50),
            "language": "en" if hot else ["es", None, "fr"][i % 3],
            "region": "Europe" if hot else None,
            "hashtags": ["#hot", "#hot"] if hot else [f"#t{i % 7}"],
            "user_id": "bot" if hot else f"u{i % 40}",
            "username": "bot" if hot else f"user{i % 40}",
            "retweet_count": i, "like_count": 1, "reply_count": 0, "quote_count": 0,
            "sentiment_score": (i % 21 - 10) / 10, "engagement_score": i % 100, "followers_count": 1000 + i,
            "processed_at": processed, "processing_date": processed.date(),
        })
    df = spark.createDataFrame([tuple(r[f.name] for f in SILVER_STORED_SCHEMA.fields) for r in rows], SILVER_STORED_SCHEMA)
    path = work_dir(spark, "hot-keys").removeprefix("file:")
    df.coalesce(1).write.parquet(f"{path}/silver_tweets.parquet")
    return path


@pytest.mark.parametrize(
    "name",
    ["popular_hashtags_by_hour", "tweet_volume_by_region", "hourly_activity_summary", "active_users_by_day",
     "top_hashtags_today", "top_users_by_engagement", "popular_hashtags_view"],
)
def test_hot_keys_match_reference_sql(spark, hot_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW silver_tweets AS SELECT * FROM read_parquet('{hot_dir}/silver_tweets.parquet')")
    fn = getattr(queries, name)
    kwargs = {"as_of": AS_OF} if name.endswith("today") or name == "top_users_by_engagement" else {}
    sql = getattr(gold_sql, name.upper() + "_SQL").replace("{as_of}", AS_OF)
    assert compare(fn(spark, hot_dir, **kwargs), con, sql) == []


def test_hot_keys_combine_before_the_shuffle(spark, hot_dir):
    text = queries.popular_hashtags_by_hour(spark, hot_dir)._jdf.queryExecution().executedPlan().toString()
    lines = text.splitlines()
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(hour" in line)
    assert any("partial_count" in line for line in lines[first_exchange:])
    assert "WindowGroupLimit" in text
