"""Streaming jobs: final outputs against a batch brute force, and restarts."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from meetpulse.plans import streams
from tests import feed_oracle
from tests.compare import assert_same_rows
from tests.conftest import tables

EPOCH = dt.datetime(1970, 1, 1)
TEN_H = dt.timedelta(hours=10)


def _window(t):
    start = EPOCH + dt.timedelta(seconds=(t - EPOCH).total_seconds() // 36000 * 36000)
    return start, start + TEN_H


def _closed(recs, clock, key, fold):
    times = [r[clock] for r in recs if r[clock] is not None]
    limit = max(times) - TEN_H
    groups = defaultdict(list)
    for r in recs:
        if r[clock] is None:
            continue
        w = _window(r[clock])
        if w[1] <= limit:
            groups[(r[key], w)].append(r)
    return [fold(k, w, rs) for (k, w), rs in groups.items()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    d = tables(request.param)
    out = feed_oracle.records(d)
    for r in out:
        r["event_time"] = feed_oracle.seconds(r["event_time_ms"])
        r["rsvp_time"] = feed_oracle.seconds(r["mtime"])
    return d, out


def test_stream_countries(spark, data):
    d, recs = data
    got = streams.stream_countries(spark, d).collect()
    assert_same_rows(got, [{"country": c} for c in {r["group_country"] for r in recs}])


@pytest.mark.parametrize("clock", ["event_time", "rsvp_time"])
def test_stream_country_cities(spark, data, clock):
    d, recs = data
    job = (streams.stream_country_cities if clock == "event_time"
           else streams.stream_country_cities_rsvp_clock)
    expected = _closed(recs, clock, "group_country", lambda k, w, rs: {
        "country": k, "window_start": w[0], "window_end": w[1],
        "cities": sorted({r["group_city"] for r in rs} - {None})})
    assert_same_rows(job(spark, d).collect(), expected)


@pytest.mark.parametrize("clock", ["event_time", "rsvp_time"])
def test_stream_city_groups(spark, data, clock):
    d, recs = data
    job = (streams.stream_city_groups if clock == "event_time"
           else streams.stream_city_groups_rsvp_clock)
    expected = _closed(recs, clock, "group_city", lambda k, w, rs: {
        "city": k, "window_start": w[0], "window_end": w[1],
        "group_ids": sorted({r["group_id"] for r in rs} - {None}),
        "group_names": sorted({r["group_name"] for r in rs} - {None})})
    assert_same_rows(job(spark, d).collect(), expected)


def test_stream_group_events(spark, data):
    d, recs = data
    rows = _closed(recs, "event_time", "group_id", lambda k, w, rs: (k, w, Counter(
        r["event_id"] for r in rs)))
    expected = [{"group_id": g, "window_start": w[0], "window_end": w[1], "event_id": e,
                 "n_cards": n} for g, w, c in rows for e, n in c.items()]
    assert_same_rows(streams.stream_group_events(spark, d).collect(), expected)


def _card(r):
    return {"event_id": r["event_id"], "event_name": r["event_name"],
            "time": r["event_time"], "topics": r["topic_names"], "group_name": r["group_name"],
            "group_city": r["group_city"], "group_country": r["group_country"],
            "mtime": r["mtime"], "rsvp_id": r["rsvp_id"]}


def test_stream_event_cards(spark, data):
    d, recs = data
    expected = [dict(msg_id=r["msg_id"], **_card(r)) for r in recs]
    assert_same_rows(streams.stream_event_cards(spark, d).collect(), expected)


def test_stream_json_sink(spark, data):
    d, recs = data
    got = [json.loads(r.value) for r in streams.stream_json_sink(spark, d).collect()]
    expected = []
    for r in recs:
        c = _card(r)
        if c["time"] is not None:
            c["time"] = c["time"].strftime("%Y-%m-%dT%H:%M:%S.000Z")
        expected.append({k: v for k, v in c.items() if v is not None})
    key = lambda o: json.dumps(o, sort_keys=True, ensure_ascii=False)
    assert sorted(map(key, got)) == sorted(map(key, expected))


def _split_copy(src_dir: str, parts: int) -> str:
    """The feed topic copied into several files, so a stream sees several batches."""
    out = tempfile.mkdtemp(prefix="meetpulse-feed-")
    os.makedirs(os.path.join(out, "rsvp_messages.parquet"))
    for i in range(parts):
        duckdb.sql(f"COPY (SELECT * EXCLUDE (part) FROM (SELECT *, ntile({parts}) OVER "
                   f"(ORDER BY kafka_ts, msg_id) AS part "
                   f"FROM read_parquet('{src_dir}/rsvp_messages.parquet')) WHERE part = {i + 1}) "
                   f"TO '{out}/rsvp_messages.parquet/part-{i}.parquet' (FORMAT PARQUET)")
    return out


def test_stream_restart_is_exactly_once(spark):
    src = tables("sf0.01")
    split = _split_copy(src, 4)
    work = tempfile.mkdtemp(prefix="meetpulse-work-")
    from meetpulse.streaming import feed_views
    from meetpulse.operators.decode import decode_records
    from meetpulse.sources.messages import stream_messages
    from meetpulse.streaming.sinks import TopicSink

    def run_once():
        stream = stream_messages(spark, f"{split}/rsvp_messages.parquet", max_files_per_trigger=1)
        cards = feed_views.event_cards_json(feed_views.event_cards(decode_records(stream)),
                                            with_msg_id=True)
        sink = TopicSink(f"{work}/cards")
        return sink, sink.start(cards, f"{work}/ck", available_now=False)

    # First run: stop after two micro-batches; second run resumes from the checkpoint.
    sink, q = run_once()
    import time
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        time.sleep(0.2)
    q.stop()
    first = sink.read(spark).count()
    stream = stream_messages(spark, f"{split}/rsvp_messages.parquet", max_files_per_trigger=1)
    cards = feed_views.event_cards_json(feed_views.event_cards(decode_records(stream)),
                                        with_msg_id=True)
    sink.start(cards, f"{work}/ck").awaitTermination()
    ids = [json.loads(r.value)["msg_id"] for r in sink.read(spark).collect()]
    assert first > 0
    assert len(ids) == len(set(ids)) == len(feed_oracle.records(src))


def test_stream_messages_job(spark):
    d = tables("sf0.01")
    expected = [{"msg_id": m, "kafka_partition": p, "kafka_offset": o, "kafka_ts": ts,
                 "value": None if v is None else v.decode("utf-8", errors="replace")}
                for m, p, o, ts, v in feed_oracle.load_messages(d)]
    assert_same_rows(streams.stream_messages_job(spark, d).collect(), expected)
