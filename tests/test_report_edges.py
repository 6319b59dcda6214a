"""The three reports and their envelopes on hand-made fact rows with edge cases."""

import datetime as dt

import pytest

from meetpulse.operators import envelopes, reports
from meetpulse.schema import FACT_SCHEMA

AS_OF = "2024-01-01 12:00:00"


def _row(time, country, state, name, topics):
    t = dt.datetime(2024, 1, 1, *time)
    return (country, name, state, topics, t.month, t.day, t.hour, t)


@pytest.fixture(scope="module")
def facts(spark):
    # Made-up RSVP fact rows around the 06:00-12:00 range.
    rows = [
        _row((5, 59, 59), "us", "NY", "Alpha", ["data", "ai"]),    # just before the range
        _row((6, 0, 0), "us", "NY", "Alpha", ["data", "ai"]),      # on the lower bound
        _row((9, 0, 0), "us", "ny", "Beta", ["data"]),             # lower-case code
        _row((10, 15, 0), "us", "CA", "Gamma", ["ai"]),
        _row((10, 30, 0), "us", "ZZ", "Delta", []),                # unknown code
        _row((10, 45, 0), "us", None, "Delta", None),              # no code, no topics
        _row((11, 0, 0), "ca", "BC", "Echo", ["hike", "hike", "art"]),
        _row((11, 30, 0), "de", None, "Föhn", []),
        _row((11, 45, 0), None, None, "Hotel", ["art"]),           # no country
        _row((12, 0, 0), "us", "NY", "Alpha", ["data", "ai"]),     # on the upper bound
        _row((12, 0, 1), "gb", None, "India", ["art"]),            # just after the range
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA)


@pytest.fixture(scope="module")
def states(spark):
    return spark.createDataFrame([("NY", "New York"), ("CA", "California")], "code string, name string")


def test_rsvps_by_country(facts):
    got = {r.country: r["count"] for r in reports.rsvps_by_country(facts, AS_OF).collect()}
    assert got == {"us": 6, "ca": 1, "de": 1, None: 1}


def test_groups_by_state(facts, states):
    got = {r.state: r.group_names for r in reports.groups_by_state(facts, states, AS_OF).collect()}
    assert got == {"New York": ["Alpha", "Beta"], "California": ["Gamma"], None: ["Delta"]}


def test_top_topic_by_country(facts):
    got = {r.country: (r.topic, r["count"]) for r in
           reports.top_topic_by_country(facts, AS_OF).collect()}
    # "ai" ties with "data" for us; repeats in one row count; de has no topics.
    assert got == {"us": ("ai", 3), "ca": ("hike", 2), None: ("art", 1)}


def test_envelopes(facts, states):
    env = envelopes.wrap_country_counts(reports.rsvps_by_country(facts, AS_OF), AS_OF).first()
    assert (env.time_start, env.time_end) == ("06:00", "12:00")
    assert [tuple(e) for e in env.statistics] == [(None, 1), ("ca", 1), ("de", 1), ("us", 6)]
    env = envelopes.wrap_state_groups(reports.groups_by_state(facts, states, AS_OF), AS_OF).first()
    assert env.time_start == "09:00"
    assert env.statistics == [{"California": ["Gamma"]}, {"New York": ["Alpha", "Beta"]}]
    env = envelopes.wrap_top_topics(reports.top_topic_by_country(facts, AS_OF), AS_OF).first()
    assert env.statistics == [{"ca": {"hike": 2}}, {"us": {"ai": 3}}]


def test_labels_across_midnight(facts):
    env = envelopes.wrap_country_counts(
        reports.rsvps_by_country(facts, "2024-01-02 03:00:00"), "2024-01-02 03:00:00").first()
    assert (env.time_start, env.time_end, env.statistics) == ("21:00", "03:00", [])
