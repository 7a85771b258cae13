"""Reference SQL (DuckDB dialect) for the trend queries and the Bronze date counts, used by the tests."""

from __future__ import annotations

from feedloom.operators.gold_sql import POSTS_CTE

HASHTAG_TREND_GROWTH_SQL = POSTS_CTE + """,
daily AS (SELECT hashtag, CAST(created_at AS DATE) AS day, count(*) AS tweet_count FROM occurrences GROUP BY 1, 2)
SELECT d.hashtag, d.day, d.tweet_count, coalesce(p.tweet_count, 0) AS prev_count,
       CASE WHEN p.tweet_count > 0 THEN (d.tweet_count - p.tweet_count) / p.tweet_count END AS growth
FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND p.day = d.day - INTERVAL 1 DAY
"""

LANGUAGE_VOLUME_MOVING_AVERAGE_SQL = POSTS_CTE + """,
daily AS (SELECT language, CAST(created_at AS DATE) AS day, count(*) AS n FROM posts GROUP BY 1, 2),
spans AS (SELECT language, min(day) AS first, max(day) AS last FROM daily GROUP BY 1),
calendar AS (SELECT language, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
filled AS (
    SELECT c.language, c.day, coalesce(d.n, 0) AS tweet_count
    FROM calendar c LEFT JOIN daily d ON c.language IS NOT DISTINCT FROM d.language AND c.day = d.day
)
SELECT language, day, tweet_count,
       sum(tweet_count) OVER (PARTITION BY language ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0
       AS avg_7d
FROM filled
"""

BRONZE_COUNT_BY_DATE_SQL = """
SELECT CAST(regexp_extract(object_key, 'date=(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE) AS date_partition,
       count(*) AS tweet_count
FROM bronze_objects GROUP BY 1
"""
