"""Column expressions shared by every layer: lenient JSON casts and derived post metrics."""

from feedloom.functions.derived import (
    engagement_level,
    influence_level,
    sentiment_category,
    text_length,
    total_engagement,
)
from feedloom.functions.json_fields import (
    iso_date_as_written,
    iso_timestamp,
    json_string,
    lenient_bigint,
    lenient_double,
    lenient_int,
)

__all__ = [
    "engagement_level",
    "influence_level",
    "iso_date_as_written",
    "iso_timestamp",
    "json_string",
    "lenient_bigint",
    "lenient_double",
    "lenient_int",
    "sentiment_category",
    "text_length",
    "total_engagement",
]
