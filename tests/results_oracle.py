"""Plain-Python folds of the result topics and lookups, from the view rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import duckdb


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def messages(tables_dir: str) -> list[tuple]:
    rows = duckdb.sql(f"SELECT msg_id, topic, kafka_ts, value "
                      f"FROM read_parquet('{tables_dir}/result_messages.parquet') ORDER BY msg_id"
                      ).fetchall()
    out = []
    for m, t, ts, v in rows:
        try:
            o = json.loads(v)
        except ValueError:
            o = None
        out.append((m, t, _utc(ts), o if isinstance(o, dict) else None))
    return out


def requests(tables_dir: str) -> list[tuple]:
    rows = duckdb.sql(f"SELECT request_id, requested_at, route, arg "
                      f"FROM read_parquet('{tables_dir}/api_requests.parquet')").fetchall()
    return [(r, _utc(ts), route, arg) for r, ts, route, arg in rows]


def iso(s):
    if s is None:
        return None
    return dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")


class Views:
    """The five views built from the messages with kafka_ts <= ``at`` (all if None)."""

    def __init__(self, msgs, at=None):
        self.countries = set()
        self.cities = defaultdict(set)
        self.events = []
        self.city_ids = defaultdict(set)
        self.city_names = defaultdict(set)
        self.group_cards = defaultdict(list)
        for m, t, ts, o in msgs:
            if o is None or (at is not None and ts > at):
                continue
            if t == "data_1" and o.get("countrys") is not None:
                self.countries.add(o["countrys"])
            elif t == "data_2" and o.get("country") is not None:
                self.cities[o["country"]].update(c for c in (o.get("citys") or []) if c is not None)
            elif t == "data_3" and o.get("event_id") is not None:
                self.events.append((m, o))
            elif t == "data_4" and o.get("city") is not None:
                self.city_ids[o["city"]].update(i for i in (o.get("group_ids") or []) if i is not None)
                self.city_names[o["city"]].update(
                    n for n in (o.get("group_names") or []) if n is not None)
            elif t == "data_5" and o.get("group_id") is not None:
                self.group_cards[o["group_id"]].extend(o.get("event") or [])


def parse_group(arg):
    if arg is None:
        return None
    s = arg.strip(" ")
    body = s[1:] if s[:1] in "+-" else s
    return int(s) if body.isdigit() and body.isascii() else None
