"""Lookups of a key that many ask for and that holds much. All rows are made up for the test."""

from datetime import datetime, timedelta

from meetpulse.operators import lookups
from tests.shuffles import shuffled_bytes

START = datetime(2025, 3, 3)
ELEMENTS, REQUESTS = 500, 1500


def at(minute):
    return START + timedelta(minutes=minute)


def stored(spark, path, rows, schema):
    """The rows from a file, whose size Spark knows, as with landed tables."""
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.parquet(str(path))


def asked(spark, tmp_path, route):
    """One request a minute, most of them when the key holds all its elements."""
    return stored(
        spark, tmp_path / "requests",
        [(i, at(i), route, "Milu") for i in range(REQUESTS)] + [(-1, at(9), route, "milu")],
        "request_id bigint, requested_at timestamp, route string, arg string")


def test_groups_of_a_popular_city(spark, tmp_path):
    """Group i comes in minute i + 1, under a name that two groups share."""
    rows = [("Milu", i, None, at(i + 1)) for i in range(ELEMENTS)]
    rows += [("Milu", None, f"Group {i // 2:03}", at(i + 1)) for i in range(ELEMENTS)]
    rows += [("Tanmor", 7, None, at(0))]
    view = stored(spark, tmp_path / "view", rows,
                  "city string, group_id bigint, group_name string, since timestamp")
    found = lookups.groups_for_city(asked(spark, tmp_path, lookups.ROUTE_CITY_GROUPS), view)
    answers = {r["request_id"]: r for r in found.collect()}
    assert answers.keys() == set(range(1, REQUESTS))
    for i, row in answers.items():
        held = min(i, ELEMENTS)
        assert row["city"] == "Milu" and row["group_ids"] == list(range(held))
        assert row["group_names"] == [f"Group {n:03}" for n in range((held + 1) // 2)]
    # The lists of all answers together hold over 600,000 ids.
    assert shuffled_bytes(found) < 2_000_000


def test_cities_of_a_popular_country(spark, tmp_path):
    """City i comes in minute i + 1."""
    rows = [("Milu", f"City {i:03}", at(i + 1)) for i in range(ELEMENTS)]
    view = stored(spark, tmp_path / "view", rows, "country string, city string, since timestamp")
    found = lookups.cities_for_country(asked(spark, tmp_path, lookups.ROUTE_CITIES), view)
    answers = {r["request_id"]: r["cities"] for r in found.collect()}
    assert answers == {i: [f"City {n:03}" for n in range(min(i, ELEMENTS))]
                       for i in range(1, REQUESTS)}
    assert shuffled_bytes(found) < 2_000_000
