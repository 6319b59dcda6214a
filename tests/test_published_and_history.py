"""Views folded from published topics, report history by run, and expected headcounts."""

import datetime as dt
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from meetpulse.operators.lookups import totals_at
from meetpulse.plans import feed, hourly, published, streams
from meetpulse.plans.common import states
from meetpulse.sources.tables import scan_facts
from tests import feed_oracle
from tests.compare import assert_same_rows, duck
from tests.conftest import tables


def test_published_topics_fold_into_what_the_streams_emit(spark):
    d = tables("sf0.001")
    work = tempfile.mkdtemp(prefix="meetpulse-published-")
    got = published.fold_published_topics(spark, d, work).collect()
    expected = Counter()
    for r in streams.stream_countries(spark, d).where("country is not null").collect():
        expected["countries", r.country, None] = 1
    for r in streams.stream_country_cities(spark, d).where("country is not null").collect():
        for city in r.cities:
            expected["cities", r.country, city] = 1
    for r in streams.stream_event_cards(spark, d).where("event_id is not null").collect():
        expected["events", r.event_id, None] += 1
    for r in streams.stream_city_groups(spark, d).where("city is not null").collect():
        for field, items in (("group_ids", r.group_ids), ("group_names", r.group_names)):
            for item in items:
                expected[field, r.city, str(item)] = 1
    for r in streams.stream_group_events(spark, d).where("group_id is not null").collect():
        expected["group_events", str(r.group_id), r.event_id] += r.n_cards
    assert {f for f, _, _ in expected} == {"countries", "cities", "events", "group_ids",
                                           "group_names", "group_events"}
    rows = [dict(field=f, key=k, item=i, copies=n) for (f, k, i), n in expected.items()]
    assert_same_rows(got, rows)
    # Starting again publishes and folds nothing twice.
    assert_same_rows(published.fold_published_topics(spark, d, work).collect(), rows)


def test_topics_never_published_are_an_error(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        published.stream_published(spark, tempfile.mkdtemp(prefix="meetpulse-none-"))


def test_every_run_keeps_its_reports(spark):
    d = tables("sf0.01")
    work = tempfile.mkdtemp(prefix="meetpulse-history-")
    hourly.batch_refresh_cycle(spark, d, work, max_runs=100)
    history = hourly.report_history_by_run(spark, d, work).collect()
    runs = duck(d, "SELECT run_id, started_at FROM refresh_runs ORDER BY run_id")
    ends = {r["run_id"]: r["started_at"].astimezone(dt.timezone.utc).replace(
        tzinfo=None, minute=0, second=0, microsecond=0) for r in runs}
    assert all(r.as_of == ends[r.run_id] for r in history)
    facts = scan_facts(spark, f"{work}/facts")
    loaded = [(r.group_country, r.time) for r in facts.select("group_country", "time").collect()]
    counts = Counter((run, country) for run, end in ends.items() for country, time in loaded
                     if end - dt.timedelta(hours=6) <= time < end)
    assert {(r.run_id, r.key): r["count"] for r in history if r.report == "country_data"} == counts
    # All three reports of one run from each part of the replay.
    for run in (sorted(ends)[60], sorted(ends)[-1]):
        out = tempfile.mkdtemp(prefix="meetpulse-reports-")
        hourly.refresh_reports(facts.where(facts.time < ends[run]), states(spark, d), ends[run], out)
        fields = hourly.REPORT_SCHEMA.fieldNames()
        assert_same_rows([r for r in hourly.read_reports(spark, out).collect()],
                         [{f: r[f] for f in fields} for r in history if r.run_id == run])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_headcount(spark, scale):
    d = tables(scale)
    latest = {}
    rows = [((r["mtime"], 0, 0), r["rsvp_id"], (r["event"] or {}).get("event_id"), r["response"],
             r["guests"]) for r in pq.read_table(f"{d}/rsvps.parquet").to_pylist()]
    rows += [((r["mtime"], 1, r["msg_id"]), r["rsvp_id"], r["event_id"], r["response"], r["guests"])
             for r in feed_oracle.records(d)]
    for order, rsvp, *answer in rows:
        if rsvp is not None and order[0] is not None:
            latest[rsvp] = max(latest.get(rsvp, (order, answer)), (order, answer),
                               key=lambda found: found[0])
    expected = {}
    for _, (event, response, guests) in latest.values():
        if event is not None:
            row = expected.setdefault(event, dict(event_id=event, going=0, declined=0, guests=0,
                                                  headcount=0))
            row["declined"] += response == "no"
            if response == "yes":
                row["going"] += 1
                row["guests"] += guests or 0
                row["headcount"] += 1 + (guests or 0)
    assert_same_rows(feed.event_headcount(spark, d).collect(), list(expected.values()))


def test_totals_stand_as_of_the_request(spark):
    """Changes before, within and after the hour of a request, made up for the test."""
    at = lambda h, m: dt.datetime(2025, 1, 1, h, m)
    requests = spark.createDataFrame([(1, 7, at(5, 30)), (2, 7, at(1, 0)), (3, 8, at(5, 0))],
                                     "request_id bigint, group_id bigint, requested_at timestamp")
    changes = spark.createDataFrame(
        [(7, at(2, 0), 4), (7, at(5, 30), 2), (7, at(5, 31), 100), (7, at(6, 0), 100)],
        "group_id bigint, since timestamp, n bigint")
    found = {r.request_id: r.n for r in totals_at(requests, changes, "n").collect()}
    assert found == {1: 6, 2: 0, 3: 0}
