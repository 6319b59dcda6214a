"""Message hygiene, RSVP upsert, watermark lateness, approximations and cards,
each against a plain-Python version."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from meetpulse.plans import archive, facts, feed
from tests import feed_oracle
from tests.compare import assert_same_rows, duck
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


def _text(v):
    return None if v is None else v.decode("utf-8", errors="replace")


@pytest.mark.parametrize("scale", SCALES)
def test_publish_json_lines(spark, scale):
    d = tables(scale)
    expected = []
    for m, _p, _o, _ts, v in feed_oracle.load_messages(d):
        t = _text(v)
        if t is None or not t.strip(" \t\r\n"):
            continue
        try:
            json.loads(t)
            status = "published"
        except ValueError:
            status = "rejected"
        expected.append({"msg_id": m, "status": status, "value": t})
    got = feed.publish_json_lines(spark, d).collect()
    assert [r.msg_id for r in got] == sorted(r.msg_id for r in got)
    assert_same_rows(got, expected)


INT64 = (-(1 << 63), (1 << 63) - 1)
NUMBER, STRING, OBJECT, ARRAY = "number", "string", "object", "array"
FIELDS = {  # the payload fields and their JSON types
    "venue": (OBJECT, {"venue_name": STRING, "lon": NUMBER, "lat": NUMBER, "venue_id": "int"}),
    "visibility": STRING, "response": STRING, "guests": "int",
    "member": (OBJECT, {"member_id": "int", "photo": STRING, "member_name": STRING}),
    "rsvp_id": "int", "mtime": "int",
    "event": (OBJECT, {"event_name": STRING, "event_id": STRING, "time": "int",
                       "event_url": STRING}),
    "group": (OBJECT, {"group_topics": (ARRAY, {"urlkey": STRING, "topic_name": STRING}),
                       "group_city": STRING, "group_country": STRING, "group_id": "int",
                       "group_name": STRING, "group_lon": NUMBER, "group_urlname": STRING,
                       "group_lat": NUMBER, "group_state": STRING}),
}


def _typed(v, spec):
    if v is None:
        return True
    if isinstance(spec, tuple):
        kind, sub = spec
        if kind == OBJECT:
            return isinstance(v, dict) and all(_typed(v.get(k), s) for k, s in sub.items())
        return isinstance(v, list) and all(
            x is None or (isinstance(x, dict) and all(_typed(x.get(k), s) for k, s in sub.items()))
            for x in v)
    if spec == "int":
        return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]
    if spec == NUMBER:
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    return isinstance(v, str)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_bad_messages(spark, scale):
    d = tables(scale)
    expected = []
    for m, _p, _o, _ts, v in feed_oracle.load_messages(d):
        obj = feed_oracle.parse(v)
        if v is None or len(v) == 0:
            reason = "empty"
        elif obj is None:
            reason = "not_json"
        elif obj.get("mtime") is None:
            reason = "no_mtime"
        elif obj.get("rsvp_id") is None:
            reason = "no_rsvp_id"
        elif not all(_typed(obj.get(k), s) for k, s in FIELDS.items()):
            reason = "bad_type"
        else:
            continue
        expected.append({"msg_id": m, "reason": reason})
    assert_same_rows(feed.quarantine_bad_messages(spark, d).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_rsvp_response(spark, scale):
    d = tables(scale)
    best, counts = {}, defaultdict(int)
    for r in feed_oracle.records(d):
        if r["rsvp_id"] is None or r["mtime"] is None:
            continue
        counts[r["rsvp_id"]] += 1
        k = (r["mtime"], r["msg_id"])
        if r["rsvp_id"] not in best or k > best[r["rsvp_id"]][0]:
            best[r["rsvp_id"]] = (k, r)
    expected = [{"rsvp_id": i, "mtime": r["mtime"], "response": r["response"],
                 "member_id": r["member_id"], "event_id": r["event_id"], "n_messages": counts[i]}
                for i, (_k, r) in best.items()]
    assert_same_rows(feed.latest_rsvp_response(spark, d).collect(), expected)


def _window_end(t):
    start = (t - dt.datetime(1970, 1, 1)).total_seconds() // 36000 * 36000
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start + 36000)


@pytest.mark.parametrize("scale", SCALES)
def test_watermark_reports(spark, scale):
    d = tables(scale)
    msgs = feed_oracle.load_messages(d)
    recs = {r["msg_id"]: r for r in feed_oracle.records(d)}
    batches = defaultdict(list)
    for m, _p, _o, ts, _v in msgs:
        hour = ts.astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0,
                                                      microsecond=0)
        batches[hour].append(m)
    mark, seen, late, per_batch = None, None, [], []
    for hour in sorted(batches):
        timed = [recs[m] for m in batches[hour] if m in recs and recs[m]["event_time_ms"] is not None]
        dropped = 0
        for r in timed:
            et = feed_oracle.seconds(r["event_time_ms"])
            if mark is not None and _window_end(et) <= mark:
                dropped += 1
                late.append({"msg_id": r["msg_id"], "event_time": et,
                             "window_start": _window_end(et) - dt.timedelta(hours=10),
                             "batch_hour": hour})
        per_batch.append({"batch_hour": hour, "watermark": mark, "records": len(timed),
                          "dropped": dropped})
        for r in timed:
            et = feed_oracle.seconds(r["event_time_ms"])
            seen = et if seen is None else max(seen, et)
        if seen is not None:
            cand = seen - dt.timedelta(hours=10)
            mark = cand if mark is None else max(mark, cand)
    assert_same_rows(feed.watermark_late_data(spark, d).collect(), late)
    assert_same_rows(feed.watermark_dropped_rows(spark, d).collect(), per_batch)


def _close(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.1 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct(spark, scale):
    d = tables(scale)
    recs = feed_oracle.records(d)
    for job, col in [(feed.approx_members_by_country, "member_id"),
                     (feed.approx_cities_by_country, "group_city")]:
        exact = defaultdict(set)
        for r in recs:
            exact[r["group_country"]]
            if r[col] is not None:
                exact[r["group_country"]].add(r[col])
        got = {r[0]: r[1] for r in job(spark, d).collect()}
        assert set(got) == set(exact)
        for k, s in exact.items():
            assert _close(got[k], len(s)), (col, k, got[k], len(s))
    exact = duck(d, """SELECT s.name AS state, count(DISTINCT f.group_name) AS n
                       FROM rsvp_facts f LEFT JOIN state_codes s ON upper(f.group_state) = s.code
                       WHERE f.group_country = 'us' GROUP BY s.name""")
    got = {r.state: r.est_groups for r in facts.approx_groups_by_state(spark, d).collect()}
    assert set(got) == {r["state"] for r in exact}
    for r in exact:
        assert _close(got[r["state"]], r["n"])


@pytest.mark.parametrize("scale", SCALES)
def test_topic_heavy_hitters(spark, scale):
    d = tables(scale)
    rows = duck(d, """SELECT country, topic, n / sum(n) OVER (PARTITION BY country) AS share FROM (
        SELECT group_country AS country, t AS topic, count(*) AS n FROM
        (SELECT group_country, unnest(topic_name) AS t FROM rsvp_facts) WHERE t IS NOT NULL
        GROUP BY 1, 2)""")
    got = {(r.country, r.topic): r.share for r in facts.approx_topic_heavy_hitters(spark, d).collect()}
    for r in rows:
        key = (r["country"], r["topic"])
        if r["share"] >= 0.02:
            assert key in got and abs(got[key] - r["share"]) <= 0.1 * r["share"]
        if r["share"] < 0.01:
            assert key not in got


def test_encode_json(spark):
    d = tables("sf0.01")
    rows = duck(d, 'SELECT DISTINCT rsvp_id, mtime, event, "group" FROM rsvps')
    expected = []
    for r in rows:
        e, g = r["event"] or {}, r["group"] or {}
        topics = None if g.get("group_topics") is None else [t["topic_name"] for t in g["group_topics"]]
        t = feed_oracle.seconds(e.get("time"))
        card = {"event_id": e.get("event_id"), "event_name": e.get("event_name"),
                "time": t.strftime("%Y-%m-%dT%H:%M:%S.000Z") if t else None, "topics": topics,
                "group_name": g.get("group_name"), "group_city": g.get("group_city"),
                "group_country": g.get("group_country")}
        expected.append({"rsvp_id": r["rsvp_id"], "mtime": r["mtime"],
                         "card": {k: v for k, v in card.items() if v is not None}})
    got = [{"rsvp_id": r.rsvp_id, "mtime": r.mtime, "card": json.loads(r.card)}
           for r in archive.encode_event_cards(spark, d).collect()]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_envelopes(spark, scale):
    d = tables(scale)
    counts = sorted(duck(d, facts.RSVPS_BY_COUNTRY_SQL),
                    key=lambda r: (r["country"] is not None, r["country"] or ""))
    env = facts.report_countries(spark, d).collect()[0]
    assert (env.time_start, env.time_end) == ("12:00", "18:00")
    assert [tuple(x) for x in env.statistics] == [(r["country"], r["count"]) for r in counts]
    states = sorted((r for r in duck(d, facts.GROUPS_BY_STATE_SQL) if r["state"] is not None),
                    key=lambda r: r["state"])
    env = facts.report_state_groups(spark, d).collect()[0]
    assert env.time_start == "15:00"
    assert env.statistics == [{r["state"]: r["group_names"]} for r in states]
    tops = sorted((r for r in duck(d, facts.TOP_TOPIC_BY_COUNTRY_SQL) if r["country"] is not None),
                  key=lambda r: r["country"])
    env = facts.report_top_topics(spark, d).collect()[0]
    assert env.statistics == [{r["country"]: {r["topic"]: r["count"]}} for r in tops]


def test_empty_envelope(spark):
    env = facts.report_countries(spark, tables("sf0.01"), as_of="2030-01-01 00:00:00").collect()
    assert len(env) == 1 and env[0].statistics == [] and env[0].time_start == "18:00"


@pytest.mark.parametrize("scale", SCALES)
def test_response_flips(spark, scale):
    d = tables(scale)
    answers = defaultdict(set)
    for r in feed_oracle.records(d):
        if r["rsvp_id"] is not None:
            answers[(r["event_id"], r["rsvp_id"])].add(r["response"])
    per_event = defaultdict(lambda: [0, 0])
    for (e, _i), a in answers.items():
        per_event[e][0] += 1
        per_event[e][1] += int({"yes", "no"} <= a)
    expected = [{"event_id": e, "rsvps": n, "flipped": f} for e, (n, f) in per_event.items()]
    assert_same_rows(feed.response_flips(spark, d).collect(), expected)


def test_arrival_lag_by_hour(spark):
    import math
    d = tables("sf0.01")
    lags = defaultdict(list)
    for r in feed_oracle.records(d):
        if r["mtime"] is None:
            continue
        hour = r["kafka_ts"].replace(minute=0, second=0, microsecond=0)
        lags[hour].append((r["kafka_ts"] - feed_oracle.seconds(r["mtime"])).total_seconds())
    got = {r.arrival_hour: r for r in feed.arrival_lag_by_hour(spark, d).collect()}
    assert set(got) == set(lags)
    for hour, values in lags.items():
        values.sort()
        pick = lambda p: values[max(0, math.ceil(p * len(values)) - 1)]
        r = got[hour]
        assert r.records == len(values)
        assert math.isclose(r.max_s, values[-1], abs_tol=1e-6)
        assert math.isclose(r.p50_s, pick(0.5), abs_tol=1e-6)
        assert math.isclose(r.p95_s, pick(0.95), abs_tol=1e-6)


@pytest.mark.parametrize("scale", SCALES)
def test_event_lead_time(spark, scale):
    import math
    d = tables(scale)
    leads = defaultdict(list)
    for r in feed_oracle.records(d):
        if r["mtime"] is None or r["event_time_ms"] is None:
            continue
        lead = (feed_oracle.seconds(r["event_time_ms"]) - feed_oracle.seconds(r["mtime"]))
        leads[r["group_country"]].append(lead.total_seconds() / 3600)
    got = {r.country: r for r in feed.event_lead_time(spark, d).collect()}
    assert set(got) == set(leads)
    for country, values in leads.items():
        values.sort()
        pick = lambda p: values[max(0, math.ceil(p * len(values)) - 1)]
        r = got[country]
        assert r.rsvps == len(values)
        assert math.isclose(r.max_h, values[-1], abs_tol=1e-9)
        assert math.isclose(r.p50_h, pick(0.5), abs_tol=1e-9)
        assert math.isclose(r.p90_h, pick(0.9), abs_tol=1e-9)
