"""Topic records to Bronze: decode, validate, date, key and flatten.

These are column expressions over the record columns (``msg_key``,
``msg_value``, ``kafka_partition``, ``msg_offset``, ``arrived_at``), so they run
unchanged on a batch read of the topic and on a streaming DataFrame.  No step
shuffles: ingest is a pure per-record projection.

Each value is parsed once into a variant for validation and routing; accepted
payloads are parsed again with the post schema only where typed columns are
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_fields import iso_date_as_written, iso_timestamp, json_string
from feedloom.operators.cleaning import cast_payload, with_derived
from feedloom.schemas import CORE_COLUMNS

RECORD_ID = ["kafka_partition", "msg_offset"]

_JSON_SCALAR = r"^(null|true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)$"
_JSON_ZERO = r"^-?0(\.0+)?([eE][+-]?[0-9]+)?$"


def utf8_or_null(raw: Column) -> Column:
    """Bytes decoded as UTF-8; NULL for NULL, empty or invalid bytes."""
    return F.when(F.length(raw) > 0, F.try_validate_utf8(raw.cast("string")))


# JSON white space: space, tab, line feed and carriage return.
_JSON_BLANKS = " \t\n\r"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_JSON_BLANKS))


def _first_char(text: Column) -> Column:
    return F.substring(_trimmed(text), 1, 1)


def _next_char(text: Column) -> Column:
    """The first non-blank character after the first character of ``text``."""
    return F.substring(F.ltrim(F.substring(text, 2, 1 << 30), F.lit(_JSON_BLANKS)), 1, 1)


def parsed_value(value: Column) -> Column:
    """The value as a variant; NULL when it is not valid JSON.

    The parser stops after the first value. Text after it can't be valid both
    in an array and in an object, so the value must parse within each.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(value))


def _is_well_formed(value: Column, parsed: Column) -> Column:
    """Valid JSON with nothing after the value.

    Containers must close with their own bracket and scalars must be one
    complete JSON token, which rejects trailing text after the parsed value.
    """
    t = _trimmed(value)
    first = F.substring(t, 1, 1)
    last = F.substring(t, -1, 1)
    return parsed.isNotNull() & (
        F.when(first == "{", last == "}")
        .when(first == "[", last == "]")
        .when(first == '"', (last == '"') & (F.length(t) >= 2))
        .otherwise(t.rlike(_JSON_SCALAR))
    )


def rejection_reason(value: Column, parsed: Column) -> Column:
    """NULL for an accepted record, else 'empty', 'not_object' or 'malformed'.

    ``parsed`` is :func:`parsed_value` of ``value``.  Accepted means a JSON
    object with at least one key.  Empty values are NULL or empty bytes and
    the JSON values null, false, 0, "", [] and {}.
    """
    t = _trimmed(value)
    first = F.substring(t, 1, 1)
    return (
        F.when(value.isNull(), "empty")
        .when(~_is_well_formed(value, parsed), "malformed")
        .when(first == "{", F.when(_next_char(t) == "}", "empty"))
        .when(first == "[", F.when(_next_char(t) == "]", "empty").otherwise("not_object"))
        .when(t.isin("null", "false", '""') | t.rlike(_JSON_ZERO), "empty")
        .otherwise("not_object")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Record id, key and value as UTF-8 text, whether the value is a JSON object, and its tweet_id."""
    value = utf8_or_null(F.col("msg_value"))
    decoded = messages.select(
        *RECORD_ID,
        utf8_or_null(F.col("msg_key")).alias("key"),
        value.alias("value"),
        "arrived_at",
        (F.length("msg_value") > 0).alias("_filled"),
    ).withColumn("_v", parsed_value(F.col("value")))
    is_object = F.when(
        F.col("_filled"),
        F.coalesce(_is_well_formed(F.col("value"), F.col("_v")) & (_first_char(F.col("value")) == "{"), F.lit(False)),
    )
    return decoded.select(
        *RECORD_ID,
        "key",
        "value",
        is_object.alias("is_object"),
        F.when(is_object, json_string(F.variant_get(F.col("_v"), "$.tweet_id", "variant"))).alias("tweet_id"),
        "arrived_at",
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every record with ``status`` ('accepted' or 'rejected') and ``reason`` (NULL when accepted).

    Adds the decoded ``value`` and its parsed form ``_v`` so that later steps
    reuse the single parse. Records that are validated already stay as they are,
    so a caller can store them once and feed every step below from them.
    """
    if {"status", "reason", "_v"} <= set(messages.columns):
        return messages
    with_value = messages.withColumn("value", utf8_or_null(F.col("msg_value"))).withColumns(
        {"_v": parsed_value(F.col("value")), "_t": _trimmed(F.col("value"))}
    )
    not_text = (F.length("msg_value") > 0) & F.col("value").isNull()
    reason = F.when(not_text, "malformed").otherwise(rejection_reason(F.col("_t"), F.col("_v")))
    return (
        with_value.withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
        .drop("_t")
    )


def accepted(messages: DataFrame) -> DataFrame:
    """Accepted records only, with the decoded ``value``."""
    return validate_messages(messages).where(F.col("status") == "accepted").drop("status", "reason")


def rejected(messages: DataFrame) -> DataFrame:
    """Rejected records with their reason: the side output kept for inspection."""
    return validate_messages(messages).where(F.col("status") == "rejected").drop("status", "_v")


def _created_at_text(parsed: Column) -> Column:
    """The payload's created_at as text (numbers as their JSON text), NULL when missing."""
    return F.try_variant_get(parsed, "$.created_at", "string")


def _payload_tweet_id(parsed: Column) -> Column:
    return json_string(F.variant_get(parsed, "$.tweet_id", "variant"))


def with_routing(records: DataFrame) -> DataFrame:
    """Add ``tweet_id``, Bronze ``date``, ``used_fallback`` and arrival ``hour`` to accepted records.

    The date is the one written in a valid ISO 8601 created_at, else the UTC
    arrival date; the hour is always the arrival hour, so late records are
    routed under their event date and arrival hour and never dropped.
    """
    ca = F.col("_created_at")
    written = iso_date_as_written(ca)
    return (
        records.withColumn("_created_at", _created_at_text(F.col("_v")))
        .withColumn("tweet_id", _payload_tweet_id(F.col("_v")))
        .withColumn("date", F.coalesce(written, F.to_date("arrived_at")))
        .withColumn("used_fallback", written.isNull())
        .withColumn("event_time", iso_timestamp(ca))
        .withColumn("hour", F.hour("arrived_at"))
        .drop("_created_at", "_v")
    )


def landing_key(date: Column, arrived_at: Column, tweet_id: Column) -> Column:
    """``date=D/hour=HH/tweet_ID_HHMMSS.json`` from the arrival clock; epoch millis when the id is missing."""
    ident = F.when(F.length(tweet_id) > 0, tweet_id).otherwise(F.unix_millis(arrived_at).cast("string"))
    return F.concat(
        F.lit("date="),
        F.date_format(date, "yyyy-MM-dd"),
        F.lit("/hour="),
        F.date_format(arrived_at, "HH"),
        F.lit("/tweet_"),
        ident,
        F.lit("_"),
        F.date_format(arrived_at, "HHmmss"),
        F.lit(".json"),
    )


def routed(messages: DataFrame) -> DataFrame:
    """Accepted records with routing columns and their Bronze ``object_key``."""
    r = with_routing(accepted(messages))
    return r.withColumn("object_key", landing_key(F.col("date"), F.col("arrived_at"), F.col("tweet_id")))


def bronze_table(messages: DataFrame) -> DataFrame:
    """Flat typed Bronze rows: record id, the 35 core columns, ``ingested_at`` and ``partition_date``.

    No filtering or de-duplication: re-sent copies and incomplete posts stay.
    """
    r = with_routing(accepted(messages)).select(
        *RECORD_ID, "value", F.col("arrived_at").alias("ingested_at"), F.col("date").alias("partition_date")
    )
    flat = cast_payload(r, body="value", keep=[*RECORD_ID, "ingested_at", "partition_date"])
    return flat.select(*RECORD_ID, *CORE_COLUMNS, "ingested_at", "partition_date")


def bronze_view(messages: DataFrame) -> DataFrame:
    """Bronze rows with text_length, sentiment_category and total_engagement added."""
    return with_derived(bronze_table(messages))


def late_arrivals(messages: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Accepted, dated records that arrived at least ``min_hours`` after their event instant."""
    r = with_routing(accepted(messages)).where(F.col("event_time").isNotNull())
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    return (
        r.withColumn("lateness_hours", lateness)
        .where(F.col("lateness_hours") >= min_hours)
        .select(*RECORD_ID, "tweet_id", "event_time", "arrived_at", "lateness_hours", "date", "hour")
    )
