"""Derived post metrics shared by the Bronze view, Silver and the dashboards.

NULL inputs fall into the last branch of each tier, and a NULL counter makes
the total NULL; these rules are part of the published table semantics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment thresholds: above +0.1 is positive, below -0.1 negative.
SENTIMENT_POSITIVE_ABOVE = 0.1
SENTIMENT_NEGATIVE_BELOW = -0.1

# Follower tiers: 100,000 and more is high, 10,000 and more medium.
HIGH_INFLUENCE_FROM = 100_000
MEDIUM_INFLUENCE_FROM = 10_000

# Engagement tiers: above 1,000 is viral, above 100 popular.
VIRAL_ABOVE = 1_000
POPULAR_ABOVE = 100


def text_length(text: Column) -> Column:
    """Number of Unicode code points in the text (NULL for NULL text)."""
    return F.length(text).cast("int")


def sentiment_category(score: Column) -> Column:
    return (
        F.when(score > SENTIMENT_POSITIVE_ABOVE, "positive")
        .when(score < SENTIMENT_NEGATIVE_BELOW, "negative")
        .otherwise("neutral")
    )


def total_engagement(retweets: Column, likes: Column, replies: Column, quotes: Column) -> Column:
    """Retweets + likes + replies + quotes; NULL when any of them is NULL.

    An overflowing sum of dirty counters is NULL rather than a failed job.
    """
    return F.try_add(F.try_add(F.try_add(retweets, likes), replies), quotes).cast("bigint")


def influence_level(followers: Column) -> Column:
    return (
        F.when(followers >= HIGH_INFLUENCE_FROM, "High Influence")
        .when(followers >= MEDIUM_INFLUENCE_FROM, "Medium Influence")
        .otherwise("Low Influence")
    )


def engagement_level(total: Column) -> Column:
    return F.when(total > VIRAL_ABOVE, "Viral").when(total > POPULAR_ABOVE, "Popular").otherwise("Regular")
