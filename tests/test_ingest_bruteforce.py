"""Topic and Bronze queries checked against plain-Python versions over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pandas as pd
import pytest

from feedloom.plans import jobs, queries

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$")


def _records(data_dir):
    return pd.read_parquet(f"{data_dir}/tweet_messages.parquet")


def _utc(ts) -> dt.datetime:
    return ts.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None)


def _text(raw):
    return raw.decode("utf-8") if raw is not None and len(raw) > 0 else None


def _parse(value):
    try:
        return True, json.loads(value)
    except (ValueError, TypeError):
        return False, None


def _reason(value):
    if value is None:
        return "empty"
    ok, doc = _parse(value)
    if not ok:
        return "malformed"
    if isinstance(doc, dict):
        return None if doc else "empty"
    if doc is None or doc is False or doc == "" or doc == [] or (not isinstance(doc, bool) and doc == 0):
        return "empty"
    return "not_object"


def _event(ca):
    if isinstance(ca, str) and ISO.match(ca):
        try:
            parsed = dt.datetime.fromisoformat(ca)
        except ValueError:
            return None
        return parsed
    return None


def _expected_routes(data_dir):
    out = {}
    for r in _records(data_dir).itertuples():
        value = _text(r.msg_value)
        if _reason(value) is not None:
            continue
        doc = json.loads(value)
        arrived = _utc(r.arrived_at)
        ev = _event(doc.get("created_at"))
        date = dt.date.fromisoformat(doc["created_at"][:10]) if ev else arrived.date()
        tid = doc.get("tweet_id") if isinstance(doc.get("tweet_id"), str) else None
        ident = tid if tid else str(int(r.arrived_at.timestamp() * 1000))
        key = f"date={date.isoformat()}/hour={arrived:%H}/tweet_{ident}_{arrived:%H%M%S}.json"
        out[(r.kafka_partition, r.msg_offset)] = (date, ev is None, key, tid, ev, arrived)
    return out


def test_decode_messages(spark, data_dir):
    got = {(r.kafka_partition, r.msg_offset): r for r in queries.decode_messages(spark, data_dir).collect()}
    for r in _records(data_dir).itertuples():
        g = got[(r.kafka_partition, r.msg_offset)]
        value = _text(r.msg_value)
        assert g.key == _text(r.msg_key) and g.value == value
        if value is None:
            assert g.is_object is None
            continue
        ok, doc = _parse(value)
        assert g.is_object == (ok and isinstance(doc, dict))
        want_id = doc.get("tweet_id") if ok and isinstance(doc, dict) else None
        assert g.tweet_id == (want_id if isinstance(want_id, str) else None)


def test_validate_messages(spark, data_dir):
    got = {(r.kafka_partition, r.msg_offset): (r.status, r.reason) for r in queries.validate_messages(spark, data_dir).collect()}
    records = _records(data_dir)
    assert len(got) == len(records)
    for r in records.itertuples():
        reason = _reason(_text(r.msg_value))
        assert got[(r.kafka_partition, r.msg_offset)] == ("accepted" if reason is None else "rejected", reason)


def test_partition_date_and_landing_key(spark, data_dir):
    want = _expected_routes(data_dir)
    dates = {(r.kafka_partition, r.msg_offset): (r.date, r.used_fallback) for r in queries.partition_date(spark, data_dir).collect()}
    keys = {(r.kafka_partition, r.msg_offset): r.object_key for r in queries.landing_key(spark, data_dir).collect()}
    assert set(dates) == set(want) == set(keys)
    for k, (date, fallback, key, *_rest) in want.items():
        assert dates[k] == (date, fallback)
        assert keys[k] == key


def test_late_arrival_routing(spark, data_dir):
    want = {}
    for k, (date, _fb, _key, tid, ev, arrived) in _expected_routes(data_dir).items():
        if ev is None:
            continue
        instant = ev.astimezone(dt.timezone.utc).replace(tzinfo=None) if ev.tzinfo else ev
        hours = (arrived - instant).total_seconds() / 3600
        if hours >= 24:
            want[k] = (tid, instant, round(hours, 6), date, arrived.hour)
    got = {
        (r.kafka_partition, r.msg_offset): (r.tweet_id, r.event_time, round(r.lateness_hours, 6), r.date, r.hour)
        for r in queries.late_arrival_routing(spark, data_dir).collect()
    }
    assert got == want


def _bodies(data_dir):
    return pd.read_parquet(f"{data_dir}/bronze_objects.parquet")


def _valid(doc):
    tid, text = doc.get("tweet_id"), doc.get("text")
    return isinstance(tid, str) and isinstance(text, str) and _event(doc.get("created_at")) is not None


def test_stage_counts_and_dedup(spark, data_dir):
    docs = [(r.object_key, r.body, json.loads(r.body)) for r in _bodies(data_dir).itertuples()]
    valid = [(k, b, d) for k, b, d in docs if _valid(d)]
    stages = {r.stage: r.rows for r in jobs.stage_counts(spark, data_dir).collect()}
    assert stages == {"read": len(docs), "valid": len(valid), "deduplicated": len({d["tweet_id"] for _, _, d in valid})}

    def instant(d):
        ev = _event(d["created_at"])
        return ev.astimezone(dt.timezone.utc).replace(tzinfo=None) if ev.tzinfo else ev

    best = {}
    for k, b, d in valid:
        rank = (instant(d), b, k)
        cur = best.get(d["tweet_id"])
        if cur is None or rank < cur[0]:
            best[d["tweet_id"]] = (rank, k, (cur[2] if cur else 0) + 1)
        else:
            best[d["tweet_id"]] = (cur[0], cur[1], cur[2] + 1)
    got = {r.tweet_id: (r.object_key, r.copies) for r in queries.dedup_by_id(spark, data_dir).collect()}
    assert got == {t: (v[1], v[2]) for t, v in best.items()}


@pytest.mark.parametrize("name", ["bronze_table", "bronze_view"])
def test_bronze_rows_cover_accepted_records(spark, data_dir, name):
    want = _expected_routes(data_dir)
    got = getattr(queries, name)(spark, data_dir).collect()
    assert sorted((r.kafka_partition, r.msg_offset) for r in got) == sorted(want)
    for r in got:
        assert r.partition_date == want[(r.kafka_partition, r.msg_offset)][0]


def test_quarantine_report(spark, data_dir):
    want = collections.Counter()
    for r in _records(data_dir).itertuples():
        reason = _reason(_text(r.msg_value))
        if reason is not None:
            want[(_utc(r.arrived_at).date(), reason)] += 1
    got = {(r.arrival_date, r.reason): r.records for r in queries.quarantine_report(spark, data_dir).collect()}
    assert got == dict(want)
