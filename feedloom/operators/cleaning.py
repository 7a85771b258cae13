"""Bronze to Silver: cast, flatten, require, de-duplicate, derive and stamp.

Each step is a column expression or a ``DataFrame -> DataFrame`` function, so
the same code cleans a daily batch, a streaming micro-batch or a SQL view.
The payload is parsed once with an explicit schema; bad fields become NULL
instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.clock import AsOf, as_of_column
from feedloom.functions.derived import (
    engagement_level,
    influence_level,
    sentiment_category,
    text_length,
    total_engagement,
)
from feedloom.functions.json_fields import (
    iso_timestamp,
    json_string,
    json_strings,
    lenient_bigint,
    lenient_double,
    lenient_int,
)
from feedloom.schemas import CORE_COLUMNS, PAYLOAD_SCHEMA, SILVER_TABLE_COLUMNS

PARSED = "_payload"


def parse_payload(body: Column) -> Column:
    """Parse a JSON body with the post schema; unknown keys are ignored."""
    return F.from_json(body, PAYLOAD_SCHEMA)


def top_level_fields(p: Column) -> list[Column]:
    """The 20 top-level post fields cast to their Silver types."""
    return [
        json_string(p["tweet_id"]).alias("tweet_id"),
        json_string(p["text"]).alias("text"),
        iso_timestamp(p["created_at"]).alias("created_at"),
        json_string(p["tweet_type"]).alias("tweet_type"),
        json_string(p["language"]).alias("language"),
        json_string(p["region"]).alias("region"),
        json_strings(p["hashtags"]).alias("hashtags"),
        json_strings(p["mentions"]).alias("mentions"),
        lenient_bigint(p["retweet_count"]).alias("retweet_count"),
        lenient_bigint(p["like_count"]).alias("like_count"),
        lenient_bigint(p["reply_count"]).alias("reply_count"),
        lenient_bigint(p["quote_count"]).alias("quote_count"),
        p["is_retweet"].alias("is_retweet"),
        p["is_reply"].alias("is_reply"),
        p["is_quote"].alias("is_quote"),
        p["has_media"].alias("has_media"),
        p["has_url"].alias("has_url"),
        lenient_double(p["sentiment_score"]).alias("sentiment_score"),
        lenient_int(p["engagement_score"]).alias("engagement_score"),
        lenient_bigint(p["reach_estimate"]).alias("reach_estimate"),
    ]


def author_fields(p: Column) -> list[Column]:
    """Eight author columns from the ``user`` object; the account's own creation time is dropped."""
    u = p["user"]
    return [
        json_string(u["user_id"]).alias("user_id"),
        json_string(u["username"]).alias("username"),
        json_string(u["display_name"]).alias("display_name"),
        lenient_bigint(u["followers_count"]).alias("followers_count"),
        lenient_bigint(u["following_count"]).alias("following_count"),
        u["verified"].alias("verified"),
        json_string(u["location"]).alias("user_location"),
        json_string(u["description"]).alias("user_description"),
    ]


def reference_fields(p: Column) -> list[Column]:
    """Ids of the retweeted, replied-to and quoted post and author, and the quoted text."""
    return [
        json_string(p["original_tweet_id"]).alias("original_tweet_id"),
        json_string(p["original_user"]["user_id"]).alias("original_user_id"),
        json_string(p["reply_to_tweet_id"]).alias("reply_to_tweet_id"),
        json_string(p["reply_to_user"]["user_id"]).alias("reply_to_user_id"),
        json_string(p["quoted_tweet_id"]).alias("quoted_tweet_id"),
        json_string(p["quoted_user"]["user_id"]).alias("quoted_user_id"),
        json_string(p["quoted_text"]).alias("quoted_text"),
    ]


def core_fields(p: Column) -> list[Column]:
    """All 35 core post columns, in table order."""
    return top_level_fields(p) + author_fields(p) + reference_fields(p)


def cast_payload(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Parse ``body`` and return ``keep`` columns (default: all input columns) plus the 35 core columns."""
    keep = df.columns if keep is None else keep
    parsed = df.withColumn(PARSED, parse_payload(F.col(body)))
    return parsed.select(*[F.col(c) for c in keep], *core_fields(F.col(PARSED)))


def require_fields(df: DataFrame) -> DataFrame:
    """Keep rows whose tweet_id, text and created_at are all non-NULL; empty strings pass."""
    return df.where(F.col("tweet_id").isNotNull() & F.col("text").isNotNull() & F.col("created_at").isNotNull())


def keep_first(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first in ``order``.

    A ``row_number() = 1`` filter that Spark plans as a window group limit: each
    map task already keeps only its first row per key before the shuffle, so a
    key holding a large share of the rows is reduced before it is exchanged.
    """
    rn = "_first_rank"
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def bronze_survivor_order() -> list[Column]:
    """Survivor rule among Bronze candidates of one id: earliest created_at, then smallest body, then key."""
    return [
        F.col("created_at").asc_nulls_last(),
        F.col("body").asc_nulls_last(),
        F.col("object_key").asc_nulls_last(),
    ]


def dedup_by_id(candidates: DataFrame) -> DataFrame:
    """One candidate per exact tweet_id, chosen deterministically (see :func:`bronze_survivor_order`)."""
    return keep_first(candidates, ["tweet_id"], bronze_survivor_order())


def with_derived(df: DataFrame) -> DataFrame:
    """Add text_length, sentiment_category and total_engagement."""
    return df.withColumns(
        {
            "text_length": text_length(F.col("text")),
            "sentiment_category": sentiment_category(F.col("sentiment_score")),
            "total_engagement": total_engagement(
                F.col("retweet_count"), F.col("like_count"), F.col("reply_count"), F.col("quote_count")
            ),
        }
    )


def stamp_processing(df: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Stamp the run: processed_at = as_of (the real clock when None) and its UTC date."""
    ts = as_of_column(as_of)
    return df.withColumns({"processed_at": ts, "processing_date": F.to_date(ts)})


def silver_candidates(bronze: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cast and flatten Bronze objects and keep those passing :func:`require_fields`.

    The output keeps ``object_key`` and ``body`` for the survivor rule, plus
    any ``extra`` input columns.
    """
    return require_fields(cast_payload(bronze, keep=["object_key", "body", *extra]))


def silver_table(bronze: DataFrame, as_of: AsOf = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 40-column Silver rows built from Bronze objects, one per distinct tweet_id.

    ``extra`` names input columns to carry after the 40 (for example a payload
    field that a schema-evolving append adds to the table).
    """
    survivors = dedup_by_id(silver_candidates(bronze, extra))
    return stamp_processing(with_derived(survivors), as_of).select(*SILVER_TABLE_COLUMNS, *extra)


def silver_posts(silver: DataFrame) -> DataFrame:
    """Stored Silver reduced to one row per tweet_id: the earliest processed copy.

    Rows equal in tweet_id and processed_at are copies, so which copy survives
    does not change any value.
    """
    return keep_first(silver, ["tweet_id"], [F.col("processed_at").asc_nulls_last()])


def todays_posts(silver: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Silver posts (earliest copy per id) whose processing_date is the date of ``as_of``.

    Only the day's partition is read in full.  The rest of the history is read
    for two columns to find each of the day's ids' first processing time, so a
    post first processed on an earlier day and re-appended today is not today's.
    """
    day = F.to_date(as_of_column(as_of))
    today = silver.where(F.col("processing_date") == day)
    history = silver.select("tweet_id", "processed_at").join(today.select("tweet_id"), "tweet_id", "left_semi")
    first_seen = history.groupBy("tweet_id").agg(F.min("processed_at").alias("_first_processed"))
    return (
        today.join(first_seen, "tweet_id")
        .where(F.col("processed_at") == F.col("_first_processed"))
        .drop("_first_processed")
        .dropDuplicates(["tweet_id"])
    )


def silver_view(posts: DataFrame) -> DataFrame:
    """Silver posts with the derived metrics and the influence and engagement tiers."""
    derived = posts if "total_engagement" in posts.columns else with_derived(posts)
    return derived.withColumns(
        {
            "influence_level": influence_level(F.col("followers_count")),
            "engagement_level": engagement_level(F.col("total_engagement")),
        }
    )


def explode_hashtags(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag occurrence, as stored; NULL and empty arrays give no row.

    ``keep`` lists the post columns to carry along (default: all but hashtags).
    """
    keep = [c for c in posts.columns if c != "hashtags"] if keep is None else keep
    return posts.select(*keep, F.posexplode("hashtags").alias("pos", "hashtag"))


__all__ = [
    "CORE_COLUMNS",
    "SILVER_TABLE_COLUMNS",
    "author_fields",
    "cast_payload",
    "core_fields",
    "dedup_by_id",
    "explode_hashtags",
    "keep_first",
    "parse_payload",
    "reference_fields",
    "require_fields",
    "silver_candidates",
    "silver_posts",
    "silver_table",
    "silver_view",
    "stamp_processing",
    "todays_posts",
    "top_level_fields",
    "with_derived",
]
