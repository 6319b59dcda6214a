"""What only late records bring, against walking through the arrival hours in plain Python."""

import datetime as dt

import duckdb
import pytest

from meetpulse.plans.late import LateLedger, late_corrections
from meetpulse.streaming.view_store import ViewStore
from tests import feed_oracle
from tests.conftest import tables

DAY = dt.timedelta(days=1)


def expected(tables_dir):
    """The reported entries, and the ids of all dropped records."""
    hours = {}
    for r in feed_oracle.records(tables_dir):
        if r["event_time_ms"] is not None:
            hours.setdefault(r["kafka_ts"].replace(minute=0, second=0, microsecond=0), []).append(r)
    epoch, size = dt.datetime(1970, 1, 1), dt.timedelta(hours=10)
    watermark, latest, kept, reported, dropped = None, dt.datetime.min, set(), {}, set()
    for hour, records in sorted(hours.items()):
        late = set()
        for r in records:
            time = feed_oracle.seconds(r["event_time_ms"])
            latest = max(latest, time)
            city, group = r["group_city"], r["group_id"]
            entries = {("cities", r["group_country"], city), ("group_ids", city, group),
                       ("group_names", city, r["group_name"]), ("group_events", group, r["event_id"])}
            entries = {(f, str(k), str(i)) for f, k, i in entries if k is not None and i is not None}
            if watermark and epoch + (time - epoch) // size * size + size <= watermark:
                dropped.add(r["msg_id"])
                late |= entries
            else:
                kept |= entries
        for entry in late - kept - reported.keys():
            reported[entry] = hour
        watermark = latest - size
    return {(*entry, hour) for entry, hour in reported.items()}, dropped


def test_one_pass_over_the_feed(spark):
    d = tables("sf0.01")
    entries, _ = expected(d)
    assert entries and {tuple(r) for r in late_corrections(spark, d).collect()} == entries


def test_stops_lose_and_repeat_nothing(spark, tmp_path, monkeypatch):
    """The topic lands in parts; each run is cut short once before it ends."""
    d, work = tables("sf0.001"), str(tmp_path / "work")
    topic = tmp_path / "tables" / "rsvp_messages.parquet"
    topic.mkdir(parents=True)
    write, stops = ViewStore.write_delta, set()

    def stopped(self, rows, batch_id):
        write(self, rows, batch_id)
        if self.root.endswith("late") and batch_id not in stops:
            stops.add(batch_id)
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(ViewStore, "write_delta", stopped)
    source, parts = f"read_parquet('{d}/rsvp_messages.parquet')", 3
    for part in range(parts):
        duckdb.sql(f"COPY (SELECT * EXCLUDE n FROM (SELECT *, ntile({parts}) OVER (ORDER BY kafka_ts, msg_id)"
                   f" AS n FROM {source}) WHERE n = {part + 1}) TO '{topic}/part-{part}.parquet'")
        with pytest.raises(Exception, match="stopped for the test"):
            late_corrections(spark, str(topic.parent), work)
        found = late_corrections(spark, str(topic.parent), work)
    entries, dropped = expected(d)
    rows = found.collect()
    assert len(stops) == parts and {tuple(r) for r in rows} == entries and len(rows) == len(entries)
    late = [r.msg_id for r in LateLedger(spark, work).late.rows().collect()]
    assert sorted(late) == sorted(dropped)
