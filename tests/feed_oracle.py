"""A plain-Python decoder of feed payloads, written from the payload rules, used
as a brute-force check of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

INT64 = (-(1 << 63), (1 << 63) - 1)
INT32 = (-(1 << 31), (1 << 31) - 1)


def _int(v, bounds=INT64):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def _str(v):
    return v if isinstance(v, str) else None


def _obj(v):
    return v if isinstance(v, dict) else {}


def parse(value: bytes | None):
    """The payload as a dict, or None when it is not one JSON object."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def record(msg_id: int, obj: dict) -> dict:
    member, event, group = _obj(obj.get("member")), _obj(obj.get("event")), _obj(obj.get("group"))
    topics = group.get("group_topics")
    names = None
    if isinstance(topics, list):
        names = [_str(_obj(t).get("topic_name")) for t in topics]
    return {
        "msg_id": msg_id,
        "rsvp_id": _int(obj.get("rsvp_id")),
        "mtime": _int(obj.get("mtime")),
        "response": _str(obj.get("response")),
        "guests": _int(obj.get("guests"), INT32),
        "member_id": _int(member.get("member_id")),
        "event_id": _str(event.get("event_id")),
        "event_name": _str(event.get("event_name")),
        "event_time_ms": _int(event.get("time")),
        "group_id": _int(group.get("group_id")),
        "group_name": _str(group.get("group_name")),
        "group_city": _str(group.get("group_city")),
        "group_country": _str(group.get("group_country")),
        "group_state": _str(group.get("group_state")),
        "topic_names": names,
    }


def load_messages(tables_dir: str) -> list[tuple]:
    return duckdb.sql(
        f"SELECT msg_id, kafka_partition, kafka_offset, kafka_ts, value "
        f"FROM read_parquet('{tables_dir}/rsvp_messages.parquet')").fetchall()


def records(tables_dir: str) -> list[dict]:
    out = []
    for msg_id, _p, _o, ts, value in load_messages(tables_dir):
        obj = parse(value)
        if obj is not None:
            r = record(msg_id, obj)
            r["kafka_ts"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
            out.append(r)
    return out


def seconds(ms):
    if ms is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)
