"""Plan checks: filters reach the scan, partitions are pruned, top-k stays top-k and no Python UDF runs."""

from __future__ import annotations

import inspect

import pytest

from feedloom.operators import cleaning, reports
from feedloom.plans import analytics, queries
from feedloom.session import work_dir
from feedloom.sources import stores, tables

AS_OF = "2026-12-29 12:30:00"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_queries():
    for mod in (queries, analytics):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            if name in {"sentiment_classifier", "content_topic_clusters", "reply_thread_roots", "user_interaction_rank"}:
                continue
            yield name, fn


@pytest.mark.parametrize("name,fn", list(_all_queries()))
def test_no_python_udf(spark, small_dir, name, fn):
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(fn).parameters else {}
    text = plan(fn(spark, small_dir, **kwargs))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_today_prunes_silver_partitions(spark, data_dir):
    path = f"{work_dir(spark, 'plan-silver')}/silver"
    stores.append_silver(tables.silver_tweets(spark, data_dir), path)
    today = cleaning.todays_posts(stores.read_silver(spark, path), AS_OF)
    text = plan(reports.regional_activity(today))
    assert "PartitionFilters: [isnotnull(processing_date" in text and "(processing_date#" in text
    assert "= 2026-12-29)" in text


def test_top_k_is_planned_as_one_operator(spark, data_dir):
    for df in (queries.top_hashtags_today(spark, data_dir, as_of=AS_OF), queries.top_engaging_tweets(spark, data_dir)):
        assert "TakeOrderedAndProject" in plan(df)


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    text = plan(queries.popular_hashtags_by_hour(spark, data_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(queries.volume_by_hour_of_day(spark, data_dir, as_of=AS_OF))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("text:" not in line and "mentions" not in line for line in read)
