"""Decoding feed messages, checked against a plain-Python decoder and on
hand-made malformed payloads."""

import datetime as dt

import pytest

from meetpulse.operators.decode import RECORD_COLUMNS, decode_records
from meetpulse.plans import feed
from meetpulse.schema import MESSAGE_SCHEMA
from tests import feed_oracle
from tests.compare import assert_same_rows
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, scale):
    d = tables(scale)
    expected = [{k: r[k] for k in RECORD_COLUMNS} for r in feed_oracle.records(d)]
    assert_same_rows(feed.decode_rsvps(spark, d).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clock_columns(spark, scale):
    d = tables(scale)
    recs = feed_oracle.records(d)
    expected = [{"msg_id": r["msg_id"], "rsvp_time": feed_oracle.seconds(r["mtime"]),
                 "event_time": feed_oracle.seconds(r["event_time_ms"])} for r in recs]
    assert_same_rows(feed.epoch_ms_to_time(spark, d).collect(), expected)
    parts = []
    for r in recs:
        t = feed_oracle.seconds(r["mtime"])
        parts.append({"msg_id": r["msg_id"], "rsvp_time": t,
                      "month": t and t.month, "day": t and t.day, "hour": t.hour if t else None})
    assert_same_rows(feed.calendar_parts_of_rsvps(spark, d).collect(), parts)


def test_scan_messages_keeps_everything(spark):
    d = tables("sf0.01")
    expected = [{"msg_id": m, "kafka_partition": p, "kafka_offset": o, "kafka_ts": ts,
                 "value": None if v is None else v.decode("utf-8", errors="replace")}
                for m, p, o, ts, v in feed_oracle.load_messages(d)]
    assert_same_rows(feed.scan_messages(spark, d).collect(), expected)


def test_tumbling_windows_are_epoch_aligned(spark):
    d = tables("sf0.01")
    rows = feed.tumbling_windows(spark, d).collect()
    assert rows
    for r in rows:
        start = (r.event_time - dt.datetime(1970, 1, 1)).total_seconds() // 36000 * 36000
        assert r.window_start == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)
        assert r.window_end - r.window_start == dt.timedelta(hours=10)


def _messages(spark, payloads):
    rows = [(i, "rsvp_feed", 0, i, dt.datetime(2025, 3, 3), None, p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_malformed_payloads(spark):
    # Payloads made up for the test: broken, empty, wrong types and bad bytes.
    payloads = [
        b'{"rsvp_id": 1, "mtime": 1741000000999, "group": {"group_name": "\xff\xfeAlpha"}}',
        b'{"rsvp_id": "r5", "mtime": 5, "guests": "0", "member": {"member_id": 3000000000}}',
        b'{"rsvp_id": 2, "mtime": 6, "extra": {"deep": [1, 2]}, "group": {"group_topics": []}}',
        b'{}',
        b'{"rsvp_id": 3, "mtime": ',
        b'',
        None,
        b'[{"rsvp_id": 4}]',
        b'{"rsvp_id": 99999999999999999999, "mtime": 7}',
        b'{"group": {"group_topics": [{"topic_name": "a"}, {"topic_name": "a"}, {}]}}',
    ]
    got = {r.msg_id: r for r in decode_records(_messages(spark, payloads)).collect()}
    assert sorted(got) == [0, 1, 2, 3, 8, 9]
    assert got[0].group_name == "��Alpha" and got[0].rsvp_id == 1
    assert got[0].rsvp_time == dt.datetime(2025, 3, 3, 11, 6, 40)
    assert got[1].rsvp_id is None and got[1].guests is None and got[1].mtime == 5
    assert got[1].member_id == 3000000000
    assert got[2].topic_names == [] and got[2].rsvp_id == 2
    assert got[3].rsvp_id is None and got[3].topic_names is None
    assert got[8].rsvp_id is None and got[8].mtime == 7
    assert got[9].topic_names == ["a", "a", None]


def test_dedupe_redelivered(spark):
    d = tables("sf0.01")
    groups = {}
    for m, _p, _o, _ts, v in feed_oracle.load_messages(d):
        if v is not None:
            first, n = groups.get(v, (m, 0))
            groups[v] = (min(first, m), n + 1)
    expected = [{"msg_id": m, "copies": n} for m, n in groups.values()]
    assert_same_rows(feed.dedupe_redelivered(spark, d).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_matches_reference_sql(spark, scale):
    from tests.compare import duck
    d = tables(scale)
    assert_same_rows(feed.dedupe_redelivered(spark, d).collect(),
                     duck(d, feed.DEDUPE_REDELIVERED_SQL))
