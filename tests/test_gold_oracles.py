"""Silver, Gold, view and dashboard queries against their DuckDB reference SQL."""

from __future__ import annotations

import inspect

import pytest

from compare import compare, duckdb_over
from feedloom.operators import gold_sql
from feedloom.plans import queries

AS_OF = "2026-12-29 12:30:00"
NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(gold_sql) if n.endswith("_SQL") and not n.startswith("_"))


def _run(spark, data_dir, name):
    fn = getattr(queries, name)
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(fn).parameters else {}
    return fn(spark, data_dir, **kwargs)


def _sql(name):
    return getattr(gold_sql, name.upper() + "_SQL").replace("{as_of}", AS_OF)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, duck, name):
    assert compare(_run(spark, data_dir, name), duck, _sql(name)) == []


@pytest.mark.parametrize(
    "name",
    ["popular_hashtags_by_hour", "hourly_activity_summary", "top_users_by_engagement", "language_performance_24h",
     "active_users_view", "top_hashtags_today", "silver_view"],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert compare(_run(spark, odd_dir, name), duckdb_over(odd_dir), _sql(name)) == []


@pytest.mark.parametrize("name", ["hashtag_trend_growth", "language_volume_moving_average"])
def test_trend_and_bronze_sql(spark, data_dir, duck, odd_dir, name):
    from feedloom.operators import analytics_sql
    from feedloom.plans import analytics

    fn = getattr(analytics, name, None) or getattr(queries, name)
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert compare(fn(spark, data_dir), duck, sql) == []
    assert compare(fn(spark, odd_dir), duckdb_over(odd_dir), sql) == []
