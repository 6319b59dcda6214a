"""The five views of the feed stream, as streaming transforms of decoded records.

* countries: each group country once, when it first appears (state is one
  row per country, so it stays small without a watermark);
* cities per country, groups per city and event cards per group, in 10-hour
  tumbling windows closed by a 10-hour watermark (append mode emits a window
  once, when the watermark passes its end, and frees its state);
* one event card per RSVP, with no state.

The clock of the windows is a parameter: ``event_time`` (when the meetup
happens) or ``rsvp_time`` (when the RSVP was made).

Cards of a group are aggregated per distinct card with a count (``copies``)
rather than collected one per RSVP, so a group with a huge number of RSVPs in
a window holds one state row per distinct card, not an ever-growing list. A
second, chained aggregation gathers each closed window's distinct cards into
the one card list of the ``data_5`` message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetpulse.functions.text import card_json
from meetpulse.functions.time import WINDOW

DELAY = "10 hours"


def _windowed(records: DataFrame, clock: str, keys: list[Column]):
    return (records.where(F.col(clock).isNotNull()).withWatermark(clock, DELAY)
            .groupBy(*keys, F.window(clock, WINDOW).alias("w")))


def _bounds() -> list[Column]:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def countries(records: DataFrame) -> DataFrame:
    """Each distinct group country, emitted once."""
    return records.select(F.col("group_country").alias("country")).dropDuplicates(["country"])


def country_cities(records: DataFrame, clock: str = "event_time") -> DataFrame:
    """Distinct cities per (country, closed window), sorted by code point."""
    return (_windowed(records, clock, [F.col("group_country").alias("country")])
            .agg(F.sort_array(F.collect_set("group_city")).alias("cities"))
            .select("country", *_bounds(), "cities"))


def city_groups(records: DataFrame, clock: str = "event_time") -> DataFrame:
    """Distinct group ids and, separately, group names per (city, closed window)."""
    return (_windowed(records, clock, [F.col("group_city").alias("city")])
            .agg(F.sort_array(F.collect_set("group_id")).alias("group_ids"),
                 F.sort_array(F.collect_set("group_name")).alias("group_names"))
            .select("city", *_bounds(), "group_ids", "group_names"))


CARD_KEYS = ["event_id", "event_name", "time", "topics", "group_name", "group_city",
             "group_country"]


def _card_columns() -> list[Column]:
    return [F.col("event_id"), F.col("event_name"), F.col("event_time").alias("time"),
            F.col("topic_names").alias("topics"), F.col("group_name"), F.col("group_city"),
            F.col("group_country")]


def group_cards(records: DataFrame, clock: str = "event_time") -> DataFrame:
    """Distinct cards per (group, window) with their number of RSVPs."""
    return group_cards_windowed(records, clock).select("group_id", *_bounds(), *CARD_KEYS,
                                                        "copies")


def group_card_lists(records: DataFrame, clock: str = "event_time") -> DataFrame:
    """Per (group, closed window): the list of its distinct cards, each with ``copies``."""
    # The window struct carries the event-time watermark, so the second
    # aggregation closes together with the first.
    return (group_cards_windowed(records, clock).groupBy("group_id", "w")
            .agg(F.collect_list(F.struct(*CARD_KEYS, "copies")).alias("event"))
            .select("group_id", *_bounds(), "event"))


def group_cards_windowed(records: DataFrame, clock: str = "event_time") -> DataFrame:
    cards = records.select("group_id", F.col(clock).alias("_clock"), *_card_columns())
    return (_windowed(cards, "_clock", [F.col("group_id")] + [F.col(c) for c in CARD_KEYS])
            .agg(F.count(F.lit(1)).alias("copies")))


def event_cards(records: DataFrame) -> DataFrame:
    """One card per RSVP record, stateless; carries mtime and rsvp_id for ordering."""
    return records.select("msg_id", *_card_columns(), "mtime", "rsvp_id")


# JSON payloads of the result topics. Window bounds ride along so that a
# consumer can tell the windows of one key apart.

def countries_json(df: DataFrame) -> DataFrame:
    return df.select(card_json(F.col("country").alias("countrys")).alias("value"))


def country_cities_json(df: DataFrame) -> DataFrame:
    return df.select(card_json(F.col("country"), F.col("cities").alias("citys"),
                               "window_start", "window_end").alias("value"))


def city_groups_json(df: DataFrame) -> DataFrame:
    return df.select(card_json("city", "group_ids", "group_names", "window_start",
                               "window_end").alias("value"))


def group_cards_json(df: DataFrame) -> DataFrame:
    """``{group_id, event: [card with human_time and copies], window_start, window_end}``."""
    cards = F.transform("event", lambda c: F.struct(
        c["event_id"].alias("event_id"), c["event_name"].alias("event_name"),
        c["time"].alias("human_time"), c["topics"].alias("topics"),
        c["group_name"].alias("group_name"), c["group_city"].alias("group_city"),
        c["group_country"].alias("group_country"), c["copies"].alias("copies")))
    return df.select(card_json("group_id", cards.alias("event"), "window_start",
                               "window_end").alias("value"))


def event_cards_json(df: DataFrame, with_msg_id: bool = False) -> DataFrame:
    cols = ["event_id", "event_name", "time", "topics", "group_name", "group_city",
            "group_country", "mtime", "rsvp_id"]
    if with_msg_id:
        cols = ["msg_id"] + cols
    return df.select(card_json(*cols).alias("value"))


# Normalized view rows (see ``operators.results``) from the output of each
# view, for folding the feed straight into the keyed views. Rows with a null
# key are left out of the views; ``since`` is when the micro-batch ran.

def _since():
    return F.current_timestamp().alias("since")


def country_view_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("country").isNotNull()).select("country", _since())


def country_city_view_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("country").isNotNull()).select(
        "country", F.explode_outer("cities").alias("city"), _since())


def event_view_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_id").isNotNull()).select(
        "msg_id", F.col("event_id").alias("id"), "event_name", "time", "topics", "group_name",
        "group_city", "group_country", _since())


def city_group_view_rows(df: DataFrame) -> DataFrame:
    keyed = df.where(F.col("city").isNotNull())
    ids = keyed.select("city", F.explode_outer("group_ids").alias("group_id"),
                       F.lit(None).cast("string").alias("group_name"), _since())
    names = keyed.select("city", F.lit(None).cast("bigint").alias("group_id"),
                         F.explode("group_names").alias("group_name"), _since())
    return ids.unionByName(names)


def group_card_view_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("group_id").isNotNull()).select(
        "group_id", *CARD_KEYS, _since(), F.col("copies").cast("bigint").alias("n"))
