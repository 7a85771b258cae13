"""Sketches, trends, graph jobs and models against exact or brute-force versions."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.operators import analytics, cleaning, models
from feedloom.plans import analytics as plans
from feedloom.schemas import SILVER_STORED_SCHEMA
from feedloom.sources import tables


@pytest.fixture(scope="module")
def posts(spark, data_dir):
    return cleaning.silver_posts(tables.silver_tweets(spark, data_dir)).cache()


@pytest.fixture(scope="module")
def local_posts(posts):
    return posts.select("tweet_id", "created_at", "user_id", "language", "hashtags", "reply_to_tweet_id",
                        "original_user_id", "reply_to_user_id", "quoted_user_id", "retweet_count", "like_count",
                        "reply_count", "quote_count").collect()


def _eng(r):
    parts = [r.retweet_count, r.like_count, r.reply_count, r.quote_count]
    return None if any(p is None for p in parts) else sum(parts)


def test_approx_unique_users_within_bound(spark, data_dir, local_posts):
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in local_posts:
        h = r.created_at.replace(minute=0, second=0, microsecond=0)
        counts[h] += 1
        if r.user_id is not None:
            exact[h].add(r.user_id)
    got = plans.approx_unique_users_hourly(spark, data_dir).collect()
    assert len(got) == len(counts)
    for r in got:
        n = len(exact[r.hour])
        assert r.tweet_count == counts[r.hour]
        assert abs(r.approx_unique_users - n) <= max(0.05 * n, 2)


def test_approx_top_hashtags_bounds(spark, data_dir, local_posts):
    per_day = collections.defaultdict(collections.Counter)
    for r in local_posts:
        for t in r.hashtags or []:
            if t is not None:
                per_day[r.created_at.date()][t] += 1
    got = collections.defaultdict(dict)
    for r in plans.approx_top_hashtags_daily(spark, data_dir).collect():
        got[r.day][r.hashtag] = r.est_count
    for day, c in per_day.items():
        n = sum(c.values())
        for tag, k in c.items():
            if k >= 0.05 * n:
                assert tag in got[day]
            if k < 0.04 * n:
                assert tag not in got[day]
        for tag, est in got[day].items():
            assert abs(est - c[tag]) <= 0.01 * n


def test_approx_quantiles_rank_bounds(spark, data_dir, local_posts):
    groups = collections.defaultdict(list)
    for r in local_posts:
        e = _eng(r)
        if e is not None:
            groups[(r.created_at.date(), r.language)].append(e)
    got = {(r.day, r.language): r for r in plans.approx_engagement_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = got[key]
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.95, r.p95)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_trend_growth_brute_force(spark, data_dir, local_posts):
    c = collections.Counter()
    for r in local_posts:
        for t in r.hashtags or []:
            c[(t, r.created_at.date())] += 1
    got = {(r.hashtag, r.day): r for r in plans.hashtag_trend_growth(spark, data_dir).collect()}
    assert set(got) == set(c)
    for (tag, day), n in c.items():
        prev = c.get((tag, day - dt.timedelta(days=1)), 0)
        r = got[(tag, day)]
        assert (r.tweet_count, r.prev_count) == (n, prev)
        assert r.growth == (None if prev == 0 else pytest.approx((n - prev) / prev))


def test_moving_average_brute_force(spark, data_dir, local_posts):
    c = collections.Counter((r.language, r.created_at.date()) for r in local_posts)
    got = {(r.language, r.day): r for r in plans.language_volume_moving_average(spark, data_dir).collect()}
    for lang in {k[0] for k in c}:
        days = [d for (l, d) in c if l == lang]
        d0, d1 = min(days), max(days)
        d = d0
        while d <= d1:
            r = got[(lang, d)]
            window = sum(c.get((lang, d - dt.timedelta(days=i)), 0) for i in range(7))
            assert r.tweet_count == c.get((lang, d), 0)
            assert r.avg_7d == pytest.approx(window / 7)
            d += dt.timedelta(days=1)
    assert len(got) == sum(((max(d for (l, d) in c if l == g) - min(d for (l, d) in c if l == g)).days + 1)
                           for g in {k[0] for k in c})


def _brute_roots(parent):
    out = {}
    for node in parent:
        seen, cur, depth = set(), node, 0
        while parent.get(cur) is not None:
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[node] = (cur, depth)
    return out


def test_reply_roots_on_built_threads(spark):
    # Made-up threads: a chain, a two-post loop, a post leading into the loop and a reply to a missing post.
    links = {"a": None, "b": "a", "c": "b", "d": "c", "e": "d", "x": "y", "y": "x", "z": "x", "m": "gone", "n": "m"}
    base = {f.name: None for f in SILVER_STORED_SCHEMA.fields}
    rows = [tuple({**base, "tweet_id": k, "reply_to_tweet_id": v}[f.name] for f in SILVER_STORED_SCHEMA.fields)
            for k, v in links.items()]
    got = {r.tweet_id: r for r in analytics.reply_thread_roots(spark.createDataFrame(rows, SILVER_STORED_SCHEMA)).collect()}
    assert (got["e"].root_tweet_id, got["e"].depth) == ("a", 4)
    assert (got["a"].root_tweet_id, got["a"].depth, got["a"].parent_missing) == ("a", 0, False)
    for k in "xyz":
        assert got[k].root_tweet_id is None and got[k].depth is None
    assert (got["m"].root_tweet_id, got["m"].depth, got["m"].parent_missing) == ("m", 0, True)
    assert (got["n"].root_tweet_id, got["n"].depth) == ("m", 1)


def test_reply_roots_brute_force(spark, data_dir, local_posts):
    ids = {r.tweet_id for r in local_posts}
    parent = {r.tweet_id: (r.reply_to_tweet_id if r.reply_to_tweet_id in ids else None) for r in local_posts}
    want = _brute_roots(parent)
    got = {r.tweet_id: r for r in plans.reply_thread_roots(spark, data_dir).collect()}
    assert set(got) == ids
    for r in local_posts:
        g = got[r.tweet_id]
        assert (g.root_tweet_id, g.depth) == want[r.tweet_id]
        assert g.parent_missing == (r.reply_to_tweet_id is not None and r.reply_to_tweet_id not in ids)


def test_pagerank_matches_power_iteration(spark, data_dir, local_posts):
    w = collections.Counter()
    for r in local_posts:
        for dst in (r.original_user_id, r.reply_to_user_id, r.quoted_user_id):
            if r.user_id is not None and dst is not None and dst != r.user_id:
                w[(r.user_id, dst)] += 1
    nodes = sorted({n for e in w for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = collections.Counter()
    for (s, _), c in w.items():
        out[s] += c
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.zeros(n)
        for (s, d), c in w.items():
            new[idx[d]] += rank[idx[s]] * c / out[s]
        dangling = sum(rank[idx[x]] for x in nodes if out[x] == 0)
        new = (1 - 0.85) / n + 0.85 * (new + dangling / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    got = {r.user_id: r.rank for r in plans.user_interaction_rank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node in nodes:
        assert got[node] == pytest.approx(rank[idx[node]], rel=1e-6, abs=1e-9)


def test_interaction_rank_rounds_broadcast_nothing(spark, capsys):
    rows = [("a", "b", "c", None), ("b", "c", None, None), ("c", "a", None, "d")]  # made-up authors
    posts = spark.createDataFrame(rows, "user_id string, original_user_id string, reply_to_user_id string, quoted_user_id string")
    ranks = analytics.user_interaction_rank(posts, tol=10.0)  # stops after a round, before a checkpoint hides its joins
    assert sum(r.rank for r in ranks.collect()) == pytest.approx(1.0, abs=1e-9)
    ranks.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_sentiment_classifier_quality(spark, data_dir, posts):
    pred = plans.sentiment_classifier(spark, data_dir)
    lab = models.labelled_posts(posts)
    cut = F.lit("2026-12-15").cast("timestamp")
    test = lab.where(F.col("created_at") >= cut)
    joined = pred.join(test, "tweet_id")
    assert joined.count() == test.count() == pred.count()
    acc = joined.agg(F.avg((F.col("predicted_category") == F.col("label_text")).cast("double"))).first()[0]
    major = lab.where(F.col("created_at") < cut).groupBy("label_text").count().orderBy(F.desc("count")).first()[0]
    base = test.agg(F.avg((F.col("label_text") == major).cast("double"))).first()[0]
    assert acc >= 0.75 and acc >= base + 0.2


def test_sentiment_ignores_case_and_blanks(spark, data_dir, posts):
    lab = models.labelled_posts(posts).where(F.col("created_at") < F.lit("2026-12-15").cast("timestamp"))
    model = models.fit_sentiment(lab)
    sample = posts.select("tweet_id", "text").limit(200)
    variant = sample.select("tweet_id", F.concat(F.lit("  "), F.upper("text"), F.lit(" \n")).alias("text"))
    a = models.predict_sentiment(model, sample).withColumnRenamed("predicted_category", "a")
    b = models.predict_sentiment(model, variant).withColumnRenamed("predicted_category", "b")
    assert a.join(b, "tweet_id").where("a != b").count() == 0


def test_forecast_beats_same_hour_last_week(spark, tables_root):
    data_dir = f"{tables_root}/sf0.1"
    posts = cleaning.silver_posts(tables.silver_tweets(spark, data_dir))
    fc = plans.volume_forecast_hourly(spark, data_dir)
    assert fc.count() == 168 and fc.where("forecast < 0").count() == 0
    actual = models.hourly_counts(posts, "2026-12-22 00:00:00", "2026-12-29 00:00:00")
    naive = models.hourly_counts(posts, "2026-12-15 00:00:00", "2026-12-22 00:00:00").select(
        (F.col("hour") + F.expr("INTERVAL 7 DAYS")).alias("hour"), F.col("n").alias("naive")
    )
    m = fc.join(actual, "hour").join(naive, "hour").agg(
        F.avg(F.abs(F.col("forecast") - F.col("n"))).alias("mae"), F.avg(F.abs(F.col("naive") - F.col("n"))).alias("base")
    ).first()
    assert m.mae <= 0.9 * m.base


def test_topic_clusters_cover_posts(spark, small_dir):
    got = plans.content_topic_clusters(spark, small_dir)
    posts = cleaning.silver_posts(tables.silver_tweets(spark, small_dir))
    assert got.count() == posts.count() == got.select("tweet_id").distinct().count()
    assert got.select("topic_id").distinct().count() > 1


def test_topics_use_words_of_a_single_post(spark):
    words = ["apple", "pear", "plum", "river", "lake", "pond"]  # made-up posts of one word, and one without
    posts = spark.createDataFrame([(str(i), w, []) for i, w in enumerate([*words, ""])], "tweet_id string, text string, hashtags array<string>")
    rows = models.content_topic_clusters(posts, k=2).collect()
    assert len(rows) == len(words) + 1 and {t for r in rows for t in r.topic_terms} == {*words}
