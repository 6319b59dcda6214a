"""Cumulative views and point-in-time lookups against plain-Python folds."""

from collections import Counter

import pytest

from meetpulse.plans import views
from tests import results_oracle as ro
from tests.compare import assert_same_rows
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def data(request):
    d = tables(request.param)
    return d, ro.messages(d), ro.requests(d)


def test_merges(spark, data):
    d, msgs, _ = data
    v = ro.Views(msgs)
    assert_same_rows(views.merge_countries(spark, d).collect(),
                     [{"country": c} for c in v.countries])
    assert_same_rows(views.all_countries(spark, d).collect(),
                     [{"countries": sorted(v.countries)}])
    assert_same_rows(views.merge_country_cities(spark, d).collect(),
                     [{"country": k, "cities": sorted(s)} for k, s in v.cities.items()])
    assert_same_rows(views.merge_city_groups(spark, d).collect(),
                     [{"city": k, "group_ids": sorted(v.city_ids[k]),
                       "group_names": sorted(v.city_names[k])} for k in v.city_ids])
    expected_events = [{"msg_id": m, "id": o["event_id"], "event_name": o.get("event_name"),
                        "time": ro.iso(o.get("time")), "topics": o.get("topics"),
                        "group_name": o.get("group_name"), "group_city": o.get("group_city"),
                        "group_country": o.get("group_country")} for m, o in v.events]
    assert_same_rows(views.merge_events(spark, d).collect(), expected_events)
    cards = Counter()
    for g, lst in v.group_cards.items():
        for c in lst:
            cards[(g, c.get("event_id"))] += 1
    assert_same_rows(views.merge_group_events(spark, d).collect(),
                     [{"group_id": g, "event_id": e, "n_cards": n} for (g, e), n in cards.items()])


def test_lookups(spark, data):
    d, msgs, reqs = data
    cities, groups, events, group_events, api = [], [], [], [], []
    for rid, at, route, arg in reqs:
        if not route.startswith("/streaming/"):
            continue
        v = ro.Views(msgs, at)
        n = 0
        if route == "/streaming/all_countries/":
            n = len(v.countries)
        elif route == "/streaming/cities_for_country/":
            if arg in v.cities:
                cities.append({"request_id": rid, "country": arg, "cities": sorted(v.cities[arg])})
                n = len(v.cities[arg])
        elif route == "/streaming/city_group/":
            if arg in v.city_ids:
                groups.append({"request_id": rid, "city": arg,
                               "group_ids": sorted(v.city_ids[arg]),
                               "group_names": sorted(v.city_names[arg])})
                n = len(v.city_ids[arg])
        elif route == "/streaming/event_id/":
            hits = [(m, o) for m, o in v.events if o["event_id"] == arg]
            if hits:
                m, o = min(hits, key=lambda h: h[0])
                events.append({"request_id": rid, "event_id": arg,
                               "event_name": o.get("event_name"), "time": ro.iso(o.get("time")),
                               "topics": o.get("topics"), "group_name": o.get("group_name"),
                               "group_city": o.get("group_city"),
                               "group_country": o.get("group_country")})
                n = 1
        elif route == "/streaming/group_event/":
            g = ro.parse_group(arg)
            if g is not None and g in v.group_cards:
                lst = v.group_cards[g]
                group_events.append({"request_id": rid, "group_id": g, "n_cards": len(lst),
                                     "n_events": len({c.get("event_id") for c in lst} - {None})})
                n = len(lst)
        api.append({"request_id": rid, "route": route, "found": n > 0, "n_items": n})
    assert_same_rows(views.cities_for_country(spark, d).collect(), cities)
    assert_same_rows(views.groups_for_city(spark, d).collect(), groups)
    assert_same_rows(views.event_by_id(spark, d).collect(), events)
    assert_same_rows(views.events_for_group(spark, d).collect(), group_events)
    assert_same_rows(views.api_lookup_batch(spark, d).collect(), api)


def test_read_result_stream(spark, data):
    d, msgs, _ = data
    keys = {"data_1": "countrys", "data_2": "country", "data_3": "event_id", "data_4": "city",
            "data_5": "group_id"}
    lists = {"data_2": "citys", "data_4": "group_ids", "data_5": "event"}
    expected = []
    for m, t, _ts, o in msgs:
        o = o or {}
        k = o.get(keys.get(t, ""))
        items = o.get(lists.get(t, ""))
        expected.append({"msg_id": m, "topic": t, "key_value": None if k is None else str(k),
                         "n_items": len(items) if isinstance(items, list) else None})
    assert_same_rows(views.read_result_stream(spark, d).collect(), expected)


SQL_CASES = [
    (views.merge_countries, views.MERGE_COUNTRIES_SQL),
    (views.all_countries, views.ALL_COUNTRIES_SQL),
    (views.merge_country_cities, views.MERGE_COUNTRY_CITIES_SQL),
    (views.merge_city_groups, views.MERGE_CITY_GROUPS_SQL),
    (views.merge_group_events, views.MERGE_GROUP_EVENTS_SQL),
    (views.read_result_stream, views.READ_RESULT_STREAM_SQL),
    (views.merge_events, views.MERGE_EVENTS_SQL),
    (views.cities_for_country, views.CITIES_FOR_COUNTRY_SQL),
    (views.groups_for_city, views.GROUPS_FOR_CITY_SQL),
    (views.event_by_id, views.EVENT_BY_ID_SQL),
    (views.events_for_group, views.EVENTS_FOR_GROUP_SQL),
    (views.api_lookup_batch, views.API_LOOKUP_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", SCALES)
def test_views_match_reference_sql(spark, job, sql, scale):
    from tests.compare import duck
    d = tables(scale)
    assert_same_rows(job(spark, d).collect(), duck(d, sql))
