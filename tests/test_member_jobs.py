"""Active members, group retention and the weekly digest against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meetpulse.operators import activity
from meetpulse.operators.suggestions import suggested_events
from meetpulse.plans import members
from meetpulse.session import ts_literal
from tests import feed_oracle
from tests.compare import duck
from tests.conftest import tables

ARCHIVE = """SELECT rsvp_id, mtime, response, member.member_id AS member_id, event.event_id AS event_id,
    event.time AS event_time_ms, "group".group_id AS group_id, "group".group_country AS group_country
    FROM rsvps"""


def answers(tables_dir):
    """Rows of the archive, then records of the feed in order."""
    return duck(tables_dir, ARCHIVE) + sorted(feed_oracle.records(tables_dir), key=lambda r: r["msg_id"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_active_members(spark, tmp_path, scale):
    d, store = tables(scale), str(tmp_path / "summaries")
    active = defaultdict(set)
    for r in answers(d):
        if r["member_id"] is not None and r["mtime"] is not None:
            active[r["group_country"], feed_oracle.seconds(r["mtime"]).date()].add(r["member_id"])
    found = {(r.country, r.day): r[2:] for r in members.active_members_by_day(spark, d, store).collect()}
    assert found.keys() == active.keys()
    for (country, day), counts in found.items():
        for span, count in zip((1, 7, 28), counts):
            exact = len(set().union(*(active.get((country, day - dt.timedelta(i)), ())
                                      for i in range(span))))
            assert count == exact if exact <= 100 else abs(count - exact) <= 0.1 * exact
    # RSVPs that are added again change nothing.
    again = members.active_members_by_day(spark, d, store).collect()
    assert {(r.country, r.day) for r in again} == found.keys()
    for r in again:
        assert r[2:] == pytest.approx(found[r.country, r.day], rel=0.05)
    hours = members.member_summaries(spark, store)
    week = activity.members_between(hours, ts_literal("2025-03-03 00:00:00"),
                                    ts_literal("2025-03-10 00:00:00")).collect()
    sunday = {c: n[1] for (c, day), n in found.items() if day == dt.date(2025, 3, 9)}
    in_week = {r.country: r.members for r in week}
    assert sunday and {c: in_week[c] for c in sunday} == pytest.approx(sunday, rel=0.05)


def test_group_retention(spark):
    d = tables("sf0.01")
    weeks = defaultdict(set)
    for r in answers(d):
        if None not in (r["member_id"], r["group_id"], r["mtime"]):
            day = feed_oracle.seconds(r["mtime"]).date()
            weeks[r["group_id"], r["member_id"]].add(day - dt.timedelta(day.weekday()))
    expected = Counter((group, min(active), (week - min(active)).days // 7)
                       for (group, _), active in weeks.items() for week in active)
    rows = members.group_retention(spark, d).collect()
    assert {tuple(r[:3]): r.members for r in rows} == expected and len(rows) == len(expected)
    assert all(r.share == r.members / expected[r.group_id, r.first_week, 0] for r in rows)


def suggested(states, beg, end, most=5):
    """``states`` are (member, group, event, event time, response)."""
    groups, answered, held, going, coming = *(defaultdict(set) for _ in range(3)), Counter(), set()
    for member, group, event, time, response in states:
        groups[member].add(group)
        if event is not None:
            answered[member].add(event)
            held[group].add(event)
            going[event] += response == "yes"
            if time is not None and beg <= time < end:
                coming.add(event)
    found = set()
    for member in groups.keys() - {None}:
        events = set().union(*(held[g] for g in groups[member] - {None})) & coming - answered[member]
        for rank, (n, event) in enumerate(sorted((-going[e], e) for e in events)[:most], 1):
            found.add((member, rank, event, -n))
    return found


def test_member_digest(spark):
    d = tables("sf0.01")
    latest = {}
    for r in answers(d):  # later rows win ties
        if r["rsvp_id"] is not None and r["mtime"] is not None and (
                r["rsvp_id"] not in latest or r["mtime"] >= latest[r["rsvp_id"]]["mtime"]):
            latest[r["rsvp_id"]] = r
    states = [tuple(r[c] for c in ("member_id", "group_id", "event_id", "event_time_ms", "response"))
              for r in latest.values()]
    beg = int(dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc).timestamp() * 1000)
    expected = suggested(states, beg, beg + 7 * 86_400_000)
    assert expected and {tuple(r) for r in members.member_digest(spark, d).collect()} == expected


def test_members_who_answered_the_best_events_get_the_next_ones(spark):
    """Made-up states: many events, shared by groups, with ties and missing ids."""
    pick = random.Random(8)
    maybe = lambda value: None if pick.random() < 0.03 else value
    rows = [(maybe(min(pick.randrange(60), pick.randrange(60))), maybe(pick.randrange(4)),
             maybe(f"e{min(pick.randrange(90), pick.randrange(90))}"), maybe(pick.randrange(12)),
             maybe(pick.choice(["yes", "no"]))) for _ in range(1_500)]
    states = spark.createDataFrame(
        rows, "member_id bigint, group_id bigint, event_id string, event_time_ms bigint, response string")
    found = suggested_events(states, F.lit(3), F.lit(5)).collect()
    assert {tuple(r) for r in found} == suggested(rows, 3, 5)
