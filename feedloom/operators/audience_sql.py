"""Reference SQL (DuckDB dialect) for the queries on spread, cohorts, tag pairs and revisions, used by the tests."""

from __future__ import annotations

from feedloom.operators.gold_sql import POSTS_CTE

POST_SPREAD_SQL = POSTS_CTE + """,
made AS (
    SELECT original_tweet_id AS id, 1 AS kind, user_id, created_at FROM posts
    UNION ALL SELECT reply_to_tweet_id, 2, user_id, created_at FROM posts
    UNION ALL SELECT quoted_tweet_id, 3, user_id, created_at FROM posts
)
SELECT m.id AS tweet_id, count(*) FILTER (kind = 1) AS retweets, count(*) FILTER (kind = 2) AS replies,
       count(*) FILTER (kind = 3) AS quotes, count(DISTINCT m.user_id) AS unique_users, any_value(p.created_at) AS posted_at,
       min(m.created_at) AS first_at, max(m.created_at) AS last_at,
       list_sort(list(m.created_at))[CAST(ceil(count(*) / 2) AS BIGINT)] AS half_at
FROM made m LEFT JOIN posts p ON p.tweet_id = m.id WHERE m.id IS NOT NULL GROUP BY m.id
"""

AUTHOR_COHORTS_SQL = POSTS_CTE + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM posts WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS authors FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later, any_value(authors) AS authors,
       count(*) AS active_authors, count(*) / any_value(authors) AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
"""

HASHTAG_PAIRS_SQL = POSTS_CTE + """,
tags AS (SELECT DISTINCT tweet_id, unnest(hashtags) AS tag FROM posts),
used AS (SELECT * FROM tags WHERE tag IS NOT NULL),
counts AS (SELECT tag, count(*) AS n FROM used GROUP BY 1)
SELECT a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS posts, any_value(ca.n) AS posts_a, any_value(cb.n) AS posts_b,
       count(*) * (SELECT count(DISTINCT tweet_id) FROM used) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM used a JOIN used b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
JOIN counts ca ON ca.tag = a.tag JOIN counts cb ON cb.tag = b.tag GROUP BY 1, 2
"""

METRIC_REVISIONS_SQL = POSTS_CTE + """,
dated AS (SELECT *, CAST(created_at AS DATE) AS day, CAST(processed_at AS DATE) AS version FROM posts),
versions AS (SELECT day, version, count(*) AS posts_added FROM dated GROUP BY 1, 2)
SELECT v.day, v.version, count(*) AS posts, any_value(posts_added) AS posts_added, count(DISTINCT user_id) AS unique_users,
       sum(retweet_count + like_count + reply_count + quote_count) AS total_engagement, avg(sentiment_score) AS avg_sentiment
FROM versions v JOIN dated d ON d.day = v.day AND d.version <= v.version GROUP BY 1, 2
"""
