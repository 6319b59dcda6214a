"""Keyed lookups against the cumulative views, as they stood when each request came.

A request is ``(request_id, requested_at, route, arg)``. Because the views
are normalized rows stamped with ``since``, "the view at time T" is the rows
with ``since <= T``. Each lookup is an equi-join of the requests with the view
rows of the requested key, so its cost is bounded by the size of the answer,
never by the whole view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from meetpulse.functions.time import hour_floor
from meetpulse.functions.keys import normalized, with_keys

ROUTE_COUNTRIES = "/streaming/all_countries/"
ROUTE_CITIES = "/streaming/cities_for_country/"
ROUTE_EVENT = "/streaming/event_id/"
ROUTE_CITY_GROUPS = "/streaming/city_group/"
ROUTE_GROUP_EVENTS = "/streaming/group_event/"


#: The route that looks a key up in each view.
KEYED_ROUTES = {"country_cities": ROUTE_CITIES, "events": ROUTE_EVENT,
                "city_groups": ROUTE_CITY_GROUPS, "group_cards": ROUTE_GROUP_EVENTS}

#: Tasks that the requests for one key are dealt to at most.
KEY_SLICES = 16


def requests_for(requests: DataFrame, route: str) -> DataFrame:
    return requests.where(F.col("route") == F.lit(route)).select(
        "request_id", "requested_at", "arg")


def parse_group_id(arg: Column) -> Column:
    """A base-10 integer after trimming spaces; anything else is null."""
    s = F.trim(arg)
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("bigint"))


def requested_keys(requests: DataFrame, view: str) -> DataFrame | None:
    """The keys looked up in a view; null for the view that is always read whole."""
    if view not in KEYED_ROUTES:
        return None
    arg = F.col("arg")
    return requests_for(requests, KEYED_ROUTES[view]).select(
        parse_group_id(arg) if view == "group_cards" else arg)


def unanswered(requests: DataFrame, indexes: dict[str, DataFrame]) -> DataFrame:
    """Lookups of keys that a view lacks, with their number, last time and a suggestion.

    ``indexes`` has ``normalized, key`` of each view's keys. One join by the normalized text
    finds both the exact key and those that differ from it in case or outer spaces.
    """
    out = None
    for view, index in indexes.items():
        asked = (requests.where(F.col("route") == KEYED_ROUTES[view]).groupBy("route", "arg")
                 .agg(F.count("*").alias("requests"), F.max("requested_at").alias("last_asked")))
        ids = view == "group_cards"
        exact = parse_group_id(F.col("arg")).cast("string") if ids else F.col("arg")
        asked = asked.withColumn("exact", exact).withColumn("normalized", normalized(F.col("exact")))
        found = with_keys(index, "normalized", asked.select("normalized"))
        similar = asked.join(found, "normalized", "left").groupBy(
            "route", "arg", "requests", "last_asked").agg(
            F.coalesce(F.bool_or(F.col("key") == F.col("exact")), F.lit(False)).alias("answered"),
            F.min(F.lit(None).cast("string") if ids else F.col("key")).alias("suggestion"))
        missing = similar.where("not answered").drop("answered")
        out = missing if out is None else out.unionByName(missing)
    return out


def _as_of(requests: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    return requests.join(rows, requests["arg"] == rows[key]).where(
        F.col("since") <= F.col("requested_at"))


def _elements_at(requests: DataFrame, rows: DataFrame, key: str, *elements: str) -> DataFrame:
    """``request_id``, the key and an ascending list ``<element>s`` of what it held at the time.

    A key's elements are gathered once, with their first arrival, and each request picks from
    that list. So no pair of a request and an element is ever shuffled. The requests of a
    popular key are dealt into slices, each with a copy of the list, and so to several tasks.
    """
    # A repeated request counts with its last time, when the view held the most.
    asked = (requests.groupBy("request_id", F.col("arg").alias(key))
             .agg(F.max("requested_at").alias("requested_at"))
             .withColumn("slice", F.pmod(F.xxhash64("request_id"), F.lit(KEY_SLICES))))
    first = rows.groupBy(key, *elements).agg(F.min("since").alias("since"))
    held = first.groupBy(key).agg(F.min("since").alias("known_since"), *(
        F.sort_array(F.collect_list(F.when(F.col(e).isNotNull(), F.struct(e, "since")))).alias(f"{e}s")
        for e in elements))
    copies = held.join(asked.select(key, "slice").distinct(), key)
    # The merge join keeps the slices of a key apart, which a broadcast would not.
    hits = asked.join(copies.hint("merge"), [key, "slice"]).where("known_since <= requested_at")
    return hits.select("request_id", key, *(
        F.filter(f"{e}s", lambda held: held.since <= F.col("requested_at"))[e].alias(f"{e}s")
        for e in elements))


def cities_for_country(requests: DataFrame, rows: DataFrame) -> DataFrame:
    return _elements_at(requests_for(requests, ROUTE_CITIES), rows, "country", "city").select(
        "request_id", "country", F.col("citys").alias("cities"))


def groups_for_city(requests: DataFrame, rows: DataFrame) -> DataFrame:
    return _elements_at(requests_for(requests, ROUTE_CITY_GROUPS), rows, "city",
                        "group_id", "group_name")


def first_cards(event_rows: DataFrame) -> DataFrame:
    """The first stored card (smallest msg_id) of each event id."""
    card = F.struct("msg_id", "since", "event_name", "time", "topics", "group_name",
                    "group_city", "group_country")
    return event_rows.groupBy("id").agg(F.min(card).alias("c")).select("id", "c.*")


def event_by_id(requests: DataFrame, event_rows: DataFrame) -> DataFrame:
    # Message ids rise with arrival time, so the first card is stored before any
    # other: if it arrived after the request, no card of the event existed yet.
    hits = _as_of(requests_for(requests, ROUTE_EVENT), first_cards(event_rows), "id")
    return hits.select("request_id", F.col("id").alias("event_id"), "event_name", "time",
                       "topics", "group_name", "group_city", "group_country")


def totals_at(requests: DataFrame, changes: DataFrame, *totals: str) -> DataFrame:
    """Each total of the request's group as it stood at the time of the request.

    ``requests`` has ``request_id, group_id, requested_at``; ``changes`` has ``group_id,
    since`` and an amount for each total. A request takes the running totals before its
    hour and adds the changes within its hour, so a busy group costs a row for each hour,
    not one for each pair of a request and a card.
    """
    keys = ["group_id", "hour"]
    asked = requests.withColumn("hour", hour_floor("requested_at"))
    steps = (changes.groupBy("group_id", "since").agg(*(F.sum(t).alias(t) for t in totals))
             .withColumn("hour", hour_floor("since")))
    hours = (steps.select(*keys, *totals)
             .unionByName(asked.select(*keys).distinct(), allowMissingColumns=True)
             .groupBy(*keys).agg(*(F.sum(t).alias(t) for t in totals)))
    earlier = Window.partitionBy("group_id").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    before = hours.select(*keys, *(F.sum(t).over(earlier).alias(f"before_{t}") for t in totals))
    within = (asked.join(steps, keys).where(F.col("since") <= F.col("requested_at"))
              .groupBy("request_id").agg(*(F.sum(t).alias(f"within_{t}") for t in totals)))
    both = asked.join(before, keys).join(within, "request_id", "left")
    return both.select("request_id", "group_id", *(
        (F.coalesce(f"before_{t}", F.lit(0)) + F.coalesce(f"within_{t}", F.lit(0))).alias(t)
        for t in totals))


def events_for_group(requests: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Cards and different events that each requested group held; no row if it held none."""
    asked = requests_for(requests, ROUTE_GROUP_EVENTS).select(
        "request_id", "requested_at", parse_group_id(F.col("arg")).alias("group_id")).where(
        "group_id is not null")
    cards = card_rows.join(asked.select("group_id").distinct(), "group_id", "left_semi")
    # An event counts from its first card on.
    events = cards.groupBy("group_id", "event_id").agg(F.min("since").alias("since"))
    changes = cards.select("group_id", "since", F.col("n").alias("n_cards"),
                           F.lit(0).cast("bigint").alias("n_events")).unionByName(
        events.where("event_id is not null").select(
            "group_id", "since", F.lit(0).cast("bigint").alias("n_cards"),
            F.lit(1).cast("bigint").alias("n_events")))
    return totals_at(asked, changes, "n_cards", "n_events").where("n_cards > 0")


def countries_seen_by(requests: DataFrame, country_rows: DataFrame) -> DataFrame:
    """Per request, how many countries the view held at its time.

    The view has no key, so rather than pairing every request with every
    country, the first-seen times are turned into a running total per hour:
    each hour that gained countries carries its total forward over the hours
    up to the next such hour (one row per hour of the span). A request then
    takes the total before its hour by an equi-join on the hour, and adds the
    countries first seen within its own hour up to its time.
    """
    first = country_rows.groupBy("country").agg(F.min("since").alias("since")).withColumn(
        "hour", hour_floor("since"))
    per_hour = first.groupBy("hour").agg(F.count(F.lit(1)).alias("new"))
    reqs = requests.withColumn("hour", hour_floor("requested_at"))
    # The last request hour bounds the carried totals; it is one scalar.
    last_s = reqs.agg(F.max(F.unix_seconds("hour"))).first()[0]
    if last_s is None:
        return reqs.select("request_id", F.lit(0).cast("bigint").alias("n_items"))
    last = F.timestamp_seconds(F.lit(last_s))
    # Hours that gained countries are at most as many as the countries, so
    # this running total is a small single-partition window.
    order = Window.orderBy("hour")
    cum = (per_hour.withColumn("through", F.sum("new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("next", F.lead("hour").over(order)))
    step = F.make_dt_interval(hours=F.lit(1))
    upto = F.coalesce(F.col("next"), last + step)
    carried = (cum.where(F.col("hour") < upto)
               .select(F.explode(F.sequence(F.col("hour") + step, upto, step)).alias("hour"),
                       F.col("through").alias("before")))
    within = (reqs.join(first.select("hour", F.col("since").alias("s")), "hour")
              .where(F.col("s") <= F.col("requested_at"))
              .groupBy("request_id").agg(F.count(F.lit(1)).alias("within")))
    return (reqs.join(carried, "hour", "left").join(within, "request_id", "left")
            .select("request_id", (F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0)))
                    .alias("n_items")))


def api_lookup_batch(requests: DataFrame, countries: DataFrame, country_cities: DataFrame,
                     events: DataFrame, city_groups: DataFrame,
                     group_cards: DataFrame) -> DataFrame:
    """Answer size of every streaming-route request, as the views stood at its time."""
    streaming = requests.where(F.col("route").startswith("/streaming/")).select(
        "request_id", "route", "requested_at", "arg")
    counts = [
        countries_seen_by(requests_for(streaming, ROUTE_COUNTRIES), countries),
        cities_for_country(streaming, country_cities).select(
            "request_id", F.size("cities").cast("bigint").alias("n_items")),
        event_by_id(streaming, events).select("request_id", F.lit(1).cast("bigint").alias("n_items")),
        groups_for_city(streaming, city_groups).select(
            "request_id", F.size("group_ids").cast("bigint").alias("n_items")),
        events_for_group(streaming, group_cards).select(
            "request_id", F.col("n_cards").alias("n_items")),
    ]
    answered = counts[0]
    for c in counts[1:]:
        answered = answered.unionByName(c)
    n = F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint")
    return (streaming.join(answered, "request_id", "left")
            .select("request_id", "route", (n > 0).alias("found"), n.alias("n_items")))
