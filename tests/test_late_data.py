"""Late data on a real stream: one landed file per micro-batch, a 10-hour
window and a 10-hour watermark on the event time."""

import datetime as dt
import json
import os
import tempfile


from meetpulse.operators.decode import decode_records
from meetpulse.operators.lateness import arrivals, batch_watermarks, late_records
from meetpulse.plans import streams
from meetpulse.schema import MESSAGE_SCHEMA

# Window boundary of 2023-12-31 22:00 UTC; hours below count from it.
BASE = dt.datetime(2023, 12, 31, 22)
BATCHES = [[("a", 1), ("b", 9)], [("c", 35)], [("d", 36)], [("late", 2)]]


def _land(spark) -> str:
    """Made-up RSVPs, one file per arrival hour with rising modification times."""
    root = tempfile.mkdtemp(prefix="meetpulse-late-")
    folder = f"{root}/rsvp_messages.parquet"
    msg_id = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for city, hour in batch:
            msg_id += 1
            event_ms = int((BASE + dt.timedelta(hours=hour) - dt.datetime(1970, 1, 1))
                           .total_seconds() * 1000)
            payload = {"rsvp_id": msg_id, "mtime": event_ms, "event": {"time": event_ms},
                       "group": {"group_country": "xx", "group_city": city}}
            rows.append((msg_id, "rsvp_feed", 0, msg_id, dt.datetime(2024, 1, 1, i), None,
                         json.dumps(payload).encode()))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/tmp{i}")
        part = [f for f in os.listdir(f"{root}/tmp{i}") if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        target = f"{folder}/part-{i}.parquet"
        os.link(f"{root}/tmp{i}/{part}", target)
        os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    return root


def test_watermark_drops_late_row_and_closes_window(spark):
    tables_dir = _land(spark)
    out = streams.stream_country_cities(spark, tables_dir, max_files=1).collect()
    assert [(r.window_start, r.window_end, r.cities) for r in out] == [
        (BASE, BASE + dt.timedelta(hours=10), ["a", "b"])]
    msgs = spark.read.parquet(f"{tables_dir}/rsvp_messages.parquet")
    timed = arrivals(decode_records(msgs))
    flagged = late_records(timed, batch_watermarks(timed, msgs)).where("dropped").collect()
    assert [r.msg_id for r in flagged] == [5]


def test_one_batch_drops_nothing(spark):
    tables_dir = _land(spark)
    out = streams.stream_country_cities(spark, tables_dir).collect()
    assert [(r.window_start, r.cities) for r in out] == [(BASE, ["a", "b", "late"])]
