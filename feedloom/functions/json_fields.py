"""Lenient casts from parsed JSON fields to typed columns.

Payload fields are parsed with :data:`feedloom.schemas.PAYLOAD_SCHEMA`: string
fields as variants, numbers as their JSON text.  The helpers below turn those
into Silver types, giving NULL instead of an error for every bad value, so a
single malformed field never fails a row or a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 date-time: date, 'T', hours and minutes, optional seconds and
# fraction, then optionally 'Z' or a +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough to hold any bigint with a fraction, so that truncation toward
# zero happens in the final cast and larger values overflow to NULL.
_WIDE_DECIMAL = "decimal(38,10)"


def json_string(field: Column) -> Column:
    """The value of a variant field when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def json_strings(field: Column) -> Column:
    """The value of a variant field when it is an array of strings (or nulls), else NULL."""
    strings = F.schema_of_variant(field).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(strings, F.variant_get(field, "$", "array<string>"))


def _numeric_text(text: Column) -> Column:
    return F.trim(text).try_cast(_WIDE_DECIMAL)


def _lenient_integral(text: Column, type_name: str) -> Column:
    # Plain integers take the fast integer parse; fractions and exponents go
    # through the wide decimal, whose cast truncates toward zero.
    return F.coalesce(text.try_cast(type_name), _numeric_text(text).try_cast(type_name))


def lenient_bigint(text: Column) -> Column:
    """A JSON number or numeric string as bigint, truncated toward zero.

    Other text, NULL and values outside the bigint range give NULL.
    """
    return _lenient_integral(text, "bigint")


def lenient_int(text: Column) -> Column:
    """Like :func:`lenient_bigint`, for a 32-bit integer."""
    return _lenient_integral(text, "int")


def lenient_double(text: Column) -> Column:
    """A JSON number or decimal numeric string as double; anything else, such as hex, NaN or Infinity, NULL."""
    number = F.trim(text)
    return F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))


def _is_iso(text: Column) -> Column:
    return F.coalesce(text.rlike(ISO_DATETIME_PATTERN), F.lit(False))


def iso_timestamp(text: Column) -> Column:
    """An ISO 8601 date-time as a UTC instant (no zone means UTC); else NULL."""
    return F.when(_is_iso(text), text.try_cast("timestamp"))


def iso_date_as_written(text: Column) -> Column:
    """The calendar date written in a valid ISO 8601 date-time, not converted to UTC."""
    return F.when(iso_timestamp(text).isNotNull(), F.substring(text, 1, 10).try_cast("date"))
