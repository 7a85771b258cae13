"""Which fields the stored payloads really hold, so that new and retyped ones are noticed."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.schemas import CORE_FIELDS

_JSON_TYPES = {
    T.StringType: ("string",),
    T.TimestampType: ("string",),
    T.LongType: ("integer",),
    T.IntegerType: ("integer",),
    T.DoubleType: ("integer", "decimal"),
    T.BooleanType: ("boolean",),
    T.ArrayType: ("array",),
}
_USER_FIELDS = {
    "user_id": "string", "username": "string", "display_name": "string", "created_at": "string", "location": "string",
    "description": "string", "followers_count": "integer", "following_count": "integer", "verified": "boolean",
}


def known_fields() -> set[tuple[str, str]]:
    """Path and JSON type of every field that the Silver columns are made from."""
    names = [n for n, _ in CORE_FIELDS]
    own = names[: names.index("reach_estimate") + 1] + ["original_tweet_id", "reply_to_tweet_id", "quoted_tweet_id", "quoted_text"]
    known = {(n, kind) for n, t in CORE_FIELDS if n in own for kind in _JSON_TYPES[type(t)]}
    known |= {(f"{n}[]", "string") for n, t in CORE_FIELDS if n in own and isinstance(t, T.ArrayType)}
    for user in ("user", "original_user", "reply_to_user", "quoted_user"):
        known |= {(user, "object")} | {(f"{user}.{f}", kind) for f, kind in _USER_FIELDS.items()}
    return known


class _Number(str):
    """A number as written."""


def _no_number(text: str):
    raise ValueError(text)


def field_types(body: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value in a payload; ``("", "invalid")`` if it isn't a JSON object.

    Payloads nested too deeply for the parser count as invalid.
    """
    try:
        whole = json.loads(body, parse_int=lambda x: _Number("integer"), parse_float=lambda x: _Number("decimal"), parse_constant=_no_number)
    except (ValueError, RecursionError):
        return {("", "invalid")}
    if not isinstance(whole, dict):
        return {("", "invalid")}
    found: set[tuple[str, str]] = set()
    left = [(key, value) for key, value in whole.items()]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            kind = "object"
            left += [(f"{path}.{key}", x) for key, x in value.items()]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[]", x) for x in value]
        elif isinstance(value, _Number):
            kind = str(value)
        else:
            kind = "null" if value is None else "boolean" if isinstance(value, bool) else "string"
        found.add((path.encode("utf-8", "replace").decode(), kind))
    return found


def payload_fields(objects: DataFrame) -> DataFrame:
    """Every path and type found in the ``body`` of Bronze objects, with how many hold it, since when and whether it is new.

    Each task adds up its own payloads, so one row per field and batch is shuffled.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: dict[tuple[str, str], list[int]] = {}
            for body, at in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                for field in field_types(body or ""):
                    held = found.setdefault(field, [0, at, at])
                    held[:] = held[0] + 1, min(held[1], at), max(held[2], at)
            rows = [{"path": p, "json_type": t, "n": n, "first": a, "last": z} for (p, t), (n, a, z) in found.items()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("path", pa.string()), ("json_type", pa.string()), ("n", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
    rows = objects.select("body", F.unix_micros("last_modified").alias("at"))
    rows = rows.mapInArrow(listed, "path string, json_type string, n long, first long, last long")
    fields = rows.groupBy("path", "json_type").agg(F.sum("n").alias("objects"), F.min("first").alias("first"), F.max("last").alias("last"))
    known = sorted(known_fields())
    path_known = F.col("path").isin(sorted({p for p, _ in known}))
    same = F.concat_ws("\n", "path", "json_type").isin([f"{p}\n{t}" for p, t in known])
    status = (
        F.when(F.col("json_type") == "invalid", None).when(~path_known, "new").when(same | (F.col("json_type") == "null"), "known").otherwise("retyped")
    )
    return fields.select(
        "path", "json_type", "objects", F.timestamp_micros("first").alias("first_seen"), F.timestamp_micros("last").alias("last_seen"), status.alias("status")
    )
