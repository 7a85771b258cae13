"""Schemas of the wire payload and of the Bronze, Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Stream records as a consumer of the post topic sees them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Landed Bronze objects: the path-like key and the stored JSON body.
BRONZE_OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

_V = T.VariantType()
_S = T.StringType()
_B = T.BooleanType()

# The post payload as it is parsed.  Fields that must be JSON strings are read
# as variants so that their JSON type can be checked; numbers are read as text
# and cast leniently; flags are read as JSON booleans only.
_USER = T.StructType(
    [
        T.StructField("user_id", _V),
        T.StructField("username", _V),
        T.StructField("display_name", _V),
        T.StructField("followers_count", _S),
        T.StructField("following_count", _S),
        T.StructField("verified", _B),
        T.StructField("created_at", _S),
        T.StructField("location", _V),
        T.StructField("description", _V),
    ]
)
_REF_USER = T.StructType([T.StructField("user_id", _V)])

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", _V),
        T.StructField("text", _V),
        T.StructField("user", _USER),
        T.StructField("created_at", _S),
        T.StructField("tweet_type", _V),
        T.StructField("language", _V),
        T.StructField("region", _V),
        T.StructField("hashtags", T.VariantType()),
        T.StructField("mentions", T.VariantType()),
        T.StructField("retweet_count", _S),
        T.StructField("like_count", _S),
        T.StructField("reply_count", _S),
        T.StructField("quote_count", _S),
        T.StructField("is_retweet", _B),
        T.StructField("is_reply", _B),
        T.StructField("is_quote", _B),
        T.StructField("has_media", _B),
        T.StructField("has_url", _B),
        T.StructField("sentiment_score", _S),
        T.StructField("engagement_score", _S),
        T.StructField("reach_estimate", _S),
        T.StructField("original_tweet_id", _V),
        T.StructField("original_user", _REF_USER),
        T.StructField("reply_to_tweet_id", _V),
        T.StructField("reply_to_user", _REF_USER),
        T.StructField("quoted_tweet_id", _V),
        T.StructField("quoted_user", _REF_USER),
        T.StructField("quoted_text", _V),
        T.StructField("client_app", _V),
    ]
)

# The 35 core post columns shared by Bronze and Silver, in table order.
CORE_FIELDS = [
    ("tweet_id", _S),
    ("text", _S),
    ("created_at", T.TimestampType()),
    ("tweet_type", _S),
    ("language", _S),
    ("region", _S),
    ("hashtags", T.ArrayType(_S)),
    ("mentions", T.ArrayType(_S)),
    ("retweet_count", T.LongType()),
    ("like_count", T.LongType()),
    ("reply_count", T.LongType()),
    ("quote_count", T.LongType()),
    ("is_retweet", _B),
    ("is_reply", _B),
    ("is_quote", _B),
    ("has_media", _B),
    ("has_url", _B),
    ("sentiment_score", T.DoubleType()),
    ("engagement_score", T.IntegerType()),
    ("reach_estimate", T.LongType()),
    ("user_id", _S),
    ("username", _S),
    ("display_name", _S),
    ("followers_count", T.LongType()),
    ("following_count", T.LongType()),
    ("verified", _B),
    ("user_location", _S),
    ("user_description", _S),
    ("original_tweet_id", _S),
    ("original_user_id", _S),
    ("reply_to_tweet_id", _S),
    ("reply_to_user_id", _S),
    ("quoted_tweet_id", _S),
    ("quoted_user_id", _S),
    ("quoted_text", _S),
]
CORE_COLUMNS = [name for name, _ in CORE_FIELDS]

# Stored Silver history: the core columns plus the run stamp (37 columns).
SILVER_STORED_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in CORE_FIELDS]
    + [T.StructField("processed_at", T.TimestampType()), T.StructField("processing_date", T.DateType())]
)
SILVER_STORED_COLUMNS = [f.name for f in SILVER_STORED_SCHEMA.fields]

# Derived columns that the full Silver table adds before the run stamp.
DERIVED_COLUMNS = ["text_length", "sentiment_category", "total_engagement"]

# The 40-column Silver table built from Bronze.
SILVER_TABLE_COLUMNS = CORE_COLUMNS + DERIVED_COLUMNS + ["processed_at", "processing_date"]
