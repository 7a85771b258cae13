"""Reference SQL (DuckDB dialect) stating what the Gold, view and report queries return.

The statements read the raw tables registered as views under their own names
(``silver_tweets`` and so on) and are used by the test suite to check the
DataFrame operators.  ``{as_of}`` stands for the processing instant, written
as ``YYYY-MM-DD HH:MM:SS`` in UTC.
"""

from __future__ import annotations

# Silver: one row per tweet_id, the copy processed first, with the derived metrics.
POSTS_CTE = """
WITH posts AS (
    SELECT *,
           length(text) AS text_length,
           CASE WHEN sentiment_score > 0.1 THEN 'positive'
                WHEN sentiment_score < -0.1 THEN 'negative'
                ELSE 'neutral' END AS sentiment_category,
           retweet_count + like_count + reply_count + quote_count AS total_engagement,
           date_trunc('hour', created_at) AS hour
    FROM silver_tweets
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY processed_at) = 1
),
occurrences AS (
    SELECT p.*, h.hashtag
    FROM posts p, unnest(p.hashtags) AS h(hashtag)
)
"""

POPULAR_HASHTAGS_BY_HOUR_SQL = POSTS_CTE + """
SELECT hour, hashtag, count(*) AS tweet_count, count(DISTINCT user_id) AS unique_mentions,
       avg(sentiment_score) AS avg_sentiment, sum(total_engagement) AS total_engagement
FROM occurrences GROUP BY hour, hashtag
"""

ACTIVE_USERS_BY_DAY_SQL = POSTS_CTE + """
SELECT CAST(created_at AS DATE) AS day, user_id, username, count(*) AS tweets_count,
       max(followers_count) AS followers_count, sum(total_engagement) AS total_engagement,
       avg(sentiment_score) AS avg_sentiment
FROM posts GROUP BY 1, 2, 3
"""

TWEET_VOLUME_BY_REGION_SQL = POSTS_CTE + """
SELECT hour, region, language, count(*) AS tweet_count, count(DISTINCT user_id) AS unique_users,
       avg(sentiment_score) AS avg_sentiment
FROM posts GROUP BY 1, 2, 3
"""

TWEET_METRICS_BY_LANGUAGE_SQL = POSTS_CTE + """
SELECT hour, language, count(*) AS tweet_count, avg(text_length) AS avg_tweet_length,
       avg(sentiment_score) AS avg_sentiment, avg(engagement_score) AS avg_engagement,
       count(DISTINCT user_id) AS unique_users
FROM posts GROUP BY 1, 2
"""

HOURLY_ACTIVITY_SUMMARY_SQL = POSTS_CTE + """,
totals AS (
    SELECT hour, count(*) AS total_tweets, count(DISTINCT user_id) AS unique_users,
           avg(sentiment_score) AS avg_sentiment, sum(total_engagement) AS total_engagement
    FROM posts GROUP BY hour
),
tags AS (
    SELECT hour, hashtag FROM (
        SELECT hour, hashtag, count(*) AS n, sum(total_engagement) AS e FROM occurrences
        WHERE hashtag IS NOT NULL GROUP BY hour, hashtag)
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, e DESC NULLS LAST, hashtag) = 1
),
regions AS (
    SELECT hour, region FROM (
        SELECT hour, region, count(*) AS n, sum(total_engagement) AS e FROM posts
        WHERE region IS NOT NULL GROUP BY hour, region)
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, e DESC NULLS LAST, region) = 1
)
SELECT t.hour, total_tweets, unique_users, avg_sentiment, total_engagement,
       g.hashtag AS top_hashtag, r.region AS top_region
FROM totals t LEFT JOIN tags g USING (hour) LEFT JOIN regions r USING (hour)
"""

HASHTAG_COUNTS_HOURLY_SQL = POSTS_CTE + """
SELECT hour, hashtag, count(*) AS tweet_count, count(DISTINCT hashtag) AS unique_mentions
FROM occurrences GROUP BY hour, hashtag
"""

USER_COUNTS_DAILY_SQL = POSTS_CTE + """
SELECT date_trunc('day', created_at) AS day, user_id, username, count(*) AS tweets_count,
       max(followers_count) AS followers_count
FROM posts GROUP BY 1, 2, 3
"""

REGION_COUNTS_HOURLY_SQL = POSTS_CTE + """
SELECT hour, region, language, count(*) AS tweet_count, count(DISTINCT region) AS unique_regions
FROM posts GROUP BY 1, 2, 3
"""

LANGUAGE_STATS_HOURLY_SQL = POSTS_CTE + """
SELECT hour, language, count(*) AS tweet_count, avg(text_length) AS avg_tweet_length,
       avg(sentiment_score) AS avg_sentiment, avg(engagement_score) AS avg_engagement
FROM posts GROUP BY 1, 2
"""

POPULAR_HASHTAGS_VIEW_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, hashtag NULLS LAST) AS INTEGER)
       AS rank_in_hour
FROM ({gold})
""".replace("{gold}", POPULAR_HASHTAGS_BY_HOUR_SQL)

ACTIVE_USERS_VIEW_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY day
       ORDER BY tweets_count DESC, user_id NULLS LAST, username NULLS LAST) AS INTEGER) AS rank_in_day
FROM ({gold})
""".replace("{gold}", ACTIVE_USERS_BY_DAY_SQL)

REGIONAL_ACTIVITY_VIEW_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY hour
       ORDER BY tweet_count DESC, region NULLS LAST, language NULLS LAST) AS INTEGER) AS rank_in_hour
FROM ({gold})
""".replace("{gold}", TWEET_VOLUME_BY_REGION_SQL)

LANGUAGE_METRICS_VIEW_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, language NULLS LAST) AS INTEGER)
       AS rank_in_hour
FROM ({gold})
""".replace("{gold}", TWEET_METRICS_BY_LANGUAGE_SQL)

# Today's posts: the Silver posts whose processing_date is the date of as_of.
TODAY_CTE = POSTS_CTE + """,
today AS (SELECT * FROM posts WHERE processing_date = CAST(TIMESTAMP '{as_of}' AS DATE))
"""

TOP_HASHTAGS_TODAY_SQL = TODAY_CTE + """
SELECT h.hashtag, count(*) AS usage_count
FROM today t, unnest(t.hashtags) AS h(hashtag)
GROUP BY 1 ORDER BY usage_count DESC, hashtag NULLS LAST LIMIT 10
"""

REGIONAL_ACTIVITY_TODAY_SQL = TODAY_CTE + "SELECT region, count(*) AS tweet_count FROM today GROUP BY 1"

SENTIMENT_DISTRIBUTION_TODAY_SQL = TODAY_CTE + (
    'SELECT sentiment_category, count(*) AS "count" FROM today GROUP BY 1'
)

TOP_USERS_BY_ENGAGEMENT_SQL = TODAY_CTE + """
SELECT username, display_name, followers_count, count(*) AS tweet_count, avg(total_engagement) AS avg_engagement
FROM today GROUP BY 1, 2, 3
ORDER BY avg_engagement DESC NULLS LAST, username NULLS LAST, display_name NULLS LAST, followers_count NULLS LAST
LIMIT 20
"""

ENGAGEMENT_BY_INFLUENCE_SQL = TODAY_CTE + """
SELECT CASE WHEN followers_count >= 100000 THEN 'High Influence'
            WHEN followers_count >= 10000 THEN 'Medium Influence'
            ELSE 'Low Influence' END AS influence_level,
       avg(total_engagement) AS avg_engagement
FROM today GROUP BY 1
"""

TWEET_TYPE_DISTRIBUTION_SQL = TODAY_CTE + 'SELECT tweet_type, count(*) AS "count" FROM today GROUP BY 1'

VOLUME_BY_HOUR_OF_DAY_SQL = TODAY_CTE + """
SELECT CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS tweet_count FROM today GROUP BY 1
"""

TRENDING_HASHTAGS_24H_SQL = """
SELECT hashtag, sum(tweet_count) AS total_mentions FROM ({view})
WHERE hour >= TIMESTAMPTZ '{as_of}+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY total_mentions DESC, hashtag NULLS LAST LIMIT 15
""".replace("{view}", POPULAR_HASHTAGS_VIEW_SQL)

LANGUAGE_PERFORMANCE_24H_SQL = """
SELECT language, sum(tweet_count) AS total_tweets, avg(avg_sentiment) AS overall_sentiment,
       avg(avg_engagement) AS overall_engagement
FROM ({view}) WHERE hour >= TIMESTAMPTZ '{as_of}+00' - INTERVAL 24 HOUR GROUP BY 1
""".replace("{view}", LANGUAGE_METRICS_VIEW_SQL)

HOURLY_TRENDING_HASHTAGS_SQL = """
SELECT CAST(hour(hour) AS INTEGER) AS hour_of_day, hashtag, tweet_count FROM ({view})
WHERE hour >= date_trunc('day', TIMESTAMPTZ '{as_of}+00') AND rank_in_hour <= 5
""".replace("{view}", POPULAR_HASHTAGS_VIEW_SQL)

SENTIMENT_DISTRIBUTION_ALL_SQL = POSTS_CTE + 'SELECT sentiment_category, count(*) AS "count" FROM posts GROUP BY 1'

TOP_ENGAGING_TWEETS_SQL = POSTS_CTE + """
SELECT tweet_id, text, total_engagement FROM posts WHERE total_engagement IS NOT NULL
ORDER BY total_engagement DESC, tweet_id LIMIT 10
"""

HASHTAGS_BY_ENGAGEMENT_SQL = """
SELECT hashtag, sum(total_engagement) AS total_engagement, count(*) AS tweet_count FROM ({gold}) GROUP BY 1
""".replace("{gold}", POPULAR_HASHTAGS_BY_HOUR_SQL)

REGION_TOTALS_SQL = """
SELECT region, sum(tweet_count) AS total_tweets, avg(avg_sentiment) AS avg_sentiment FROM ({gold}) GROUP BY 1
""".replace("{gold}", TWEET_VOLUME_BY_REGION_SQL)

USER_ACTIVITY_SQL = """
SELECT username, tweets_count, followers_count, total_engagement FROM ({gold})
""".replace("{gold}", ACTIVE_USERS_BY_DAY_SQL)

LANGUAGE_TOTALS_SQL = """
SELECT language, sum(tweet_count) AS total_tweets, avg(avg_sentiment) AS avg_sentiment FROM ({gold}) GROUP BY 1
""".replace("{gold}", TWEET_METRICS_BY_LANGUAGE_SQL)

LAYER_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS tweet_count FROM bronze_objects
UNION ALL SELECT 'silver', count(*) FROM silver_tweets
UNION ALL SELECT 'gold_hashtags', count(*) FROM ({gold})
""".replace("{gold}", POPULAR_HASHTAGS_BY_HOUR_SQL)

TABLE_COUNT_SQL = """
SELECT 'tweet_messages' AS table_name, count(*) AS row_count FROM tweet_messages
UNION ALL SELECT 'bronze_objects', count(*) FROM bronze_objects
UNION ALL SELECT 'silver_tweets', count(*) FROM silver_tweets
"""

SILVER_VIEW_SQL = POSTS_CTE + """
SELECT tweet_id, processing_date, CAST(text_length AS INTEGER) AS text_length, sentiment_category, total_engagement,
       CASE WHEN followers_count >= 100000 THEN 'High Influence'
            WHEN followers_count >= 10000 THEN 'Medium Influence'
            ELSE 'Low Influence' END AS influence_level,
       CASE WHEN total_engagement > 1000 THEN 'Viral'
            WHEN total_engagement > 100 THEN 'Popular'
            ELSE 'Regular' END AS engagement_level
FROM posts
"""

EXPLODE_HASHTAGS_SQL = POSTS_CTE + """
SELECT tweet_id, CAST(i AS INTEGER) AS pos, hashtags[i + 1] AS hashtag
FROM posts, range(len(hashtags)) AS r(i)
"""

SILVER_SCAN_SQL = "SELECT tweet_id, processed_at, processing_date FROM silver_tweets"

TEXT_LENGTH_SQL = "SELECT tweet_id, processed_at, CAST(length(text) AS INTEGER) AS text_length FROM silver_tweets"

SENTIMENT_CATEGORY_SQL = """
SELECT tweet_id, processed_at,
       CASE WHEN sentiment_score > 0.1 THEN 'positive' WHEN sentiment_score < -0.1 THEN 'negative'
            ELSE 'neutral' END AS sentiment_category
FROM silver_tweets
"""

TOTAL_ENGAGEMENT_SQL = """
SELECT tweet_id, processed_at, retweet_count + like_count + reply_count + quote_count AS total_engagement
FROM silver_tweets
"""

INFLUENCE_LEVEL_SQL = """
SELECT tweet_id, processed_at,
       CASE WHEN followers_count >= 100000 THEN 'High Influence' WHEN followers_count >= 10000 THEN 'Medium Influence'
            ELSE 'Low Influence' END AS influence_level
FROM silver_tweets
"""

ENGAGEMENT_LEVEL_SQL = """
SELECT tweet_id, processed_at,
       CASE WHEN retweet_count + like_count + reply_count + quote_count > 1000 THEN 'Viral'
            WHEN retweet_count + like_count + reply_count + quote_count > 100 THEN 'Popular'
            ELSE 'Regular' END AS engagement_level
FROM silver_tweets
"""
