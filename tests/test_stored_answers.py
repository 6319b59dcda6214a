"""Lookups and reports served from stored views and report tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from meetpulse.operators.served import last_run_before
from meetpulse.plans import hourly, views
from tests.compare import assert_same_rows, duck
from tests.conftest import tables

D = tables("sf0.01")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Stored views, and the requests without the topics that the views came from."""
    root = tmp_path_factory.mktemp("stored")
    views.store_views(spark, D, f"{root}/views")
    spark.read.parquet(f"{D}/api_requests.parquet").write.parquet(f"{root}/only/api_requests.parquet")
    return f"{root}/only", f"{root}/views"


@pytest.mark.parametrize("lookup, sql", [
    (views.cities_for_country, views.CITIES_FOR_COUNTRY_SQL),
    (views.groups_for_city, views.GROUPS_FOR_CITY_SQL),
    (views.event_by_id, views.EVENT_BY_ID_SQL), (views.events_for_group, views.EVENTS_FOR_GROUP_SQL),
    (views.api_lookup_batch, views.API_LOOKUP_BATCH_SQL)])
def test_lookups_need_the_stored_views_alone(spark, stored, lookup, sql):
    requests, views_dir = stored
    assert_same_rows(lookup(spark, requests, views_dir).collect(), duck(D, sql))


def test_keys_reach_the_scan(spark, stored):
    store = views.view_store(spark, stored[1], "country_cities")
    plan = store.rows(keys=spark.createDataFrame([("us",)], "k string"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "EqualTo(country,us)" in plan


def test_unanswered_lookups(spark, stored):
    keys = {route: set() for route in ("cities_for_country", "event_id", "city_group", "group_event")}
    fields = {"data_2": ("cities_for_country", "country"), "data_3": ("event_id", "event_id"),
              "data_4": ("city_group", "city"), "data_5": ("group_event", "group_id")}
    for row in duck(D, "SELECT topic, value FROM result_messages"):
        if row["topic"] in fields:
            route, field = fields[row["topic"]]
            value = json.loads(row["value"])
            if value.get(field) is not None and (route != "group_event" or value["event"]):
                keys[route].add(str(value[field]))
    asked = defaultdict(list)
    for r in duck(D, "SELECT route, arg, requested_at FROM api_requests"):
        asked[r["route"], r["arg"]].append(r["requested_at"])
    expected = []
    for (route, arg), times in asked.items():
        name = route.removeprefix("/streaming/").strip("/")
        if name not in keys:
            continue
        key, hint = arg, None
        if name == "group_event":
            digits = (arg or "").strip(" ")
            key = str(int(digits)) if digits.lstrip("+-").isdigit() else None
        elif arg is not None:
            plain = arg.strip(" ").lower()
            hint = min((k for k in keys[name] if k.strip(" ").lower() == plain), default=None)
        if key not in keys[name]:
            expected.append({"route": route, "arg": arg, "requests": len(times),
                             "last_asked": max(times), "suggestion": hint})
    found = views.unanswered_lookups(spark, *stored).collect()
    assert any(r.suggestion for r in found)
    assert_same_rows(found, expected)


def test_last_run_before_each_request(spark):
    """Times are made up: runs out of order, gaps, equal times, and requests before any run."""
    at = lambda minutes: dt.datetime(2025, 3, 3) + dt.timedelta(minutes=minutes)
    runs = [(1, 100), (2, 90), (3, 110), (4, 600), (6, 600), (5, 610), (7, 1500)]
    times = [0, 89, 90, 99, 100, 109, 110, 300, 599, 600, 611, 1499, 1500, 9999]
    found = last_run_before(
        spark.createDataFrame([(m, at(m)) for m in times], "m int, requested_at timestamp"),
        spark.createDataFrame([(r, at(m)) for r, m in runs], "run_id bigint, started_at timestamp"))
    assert {r.m: r.run_id for r in found.collect()} == {
        m: max((r for r, start in runs if start <= m), default=None) for m in times}


def test_batch_answers_match_the_report_history(spark, tmp_path):
    work = str(tmp_path / "cycle")
    history = defaultdict(list)
    ends = {r.run_id: r.load_end for r in hourly.batch_refresh_cycle(spark, D, work).collect()}
    for r in hourly.report_history_by_run(spark, D, work).collect():
        history[r.run_id, r.report].append(r)
    starts = duck(D, "SELECT run_id, started_at FROM refresh_runs")
    expected = []
    for r in duck(D, "SELECT * FROM api_requests WHERE starts_with(route, '/batch/')"):
        report = r["route"].split("/")[2]
        run = max((s["run_id"] for s in starts if s["started_at"] <= r["requested_at"]), default=None)
        rows = [e for e in history[run, report] if e.key is not None or report == "country_data"]
        rows.sort(key=lambda e: (e.key is not None, (e.key or "").encode()))
        back = dt.timedelta(hours=3 if report == "country_groups_data" else 6)
        label = lambda time: time and time.strftime("%H:00")
        expected.append({
            "request_id": r["request_id"], "route": r["route"], "run_id": run,
            "time_start": label(run and ends[run] - back), "time_end": label(run and ends[run]),
            "statistics": [{"key": e.key, "topic": e.topic, "count": e["count"],
                            "group_names": e.group_names} for e in rows]})
    assert_same_rows(hourly.batch_api_answers(spark, D, work).collect(), expected)
