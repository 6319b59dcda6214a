"""The five result topics and the cumulative keyed views folded from them.

Result topics:

* ``data_1`` ``{countrys}``: a country seen for the first time.
* ``data_2`` ``{country, citys[]}``: cities of a country in one window.
* ``data_3`` an event card, one per RSVP.
* ``data_4`` ``{city, group_ids[], group_names[]}``: groups of a city in one window.
* ``data_5`` ``{group_id, event[cards]}``: cards of a group in one window. A
  card may carry ``copies``: how many RSVPs it stands for (1 when absent).

Each view is kept *normalized*: one row per (key, element) with ``since``, the
arrival time of the element's first message, instead of one growing array per
key. Folding is then a plain aggregation that Spark combines map-side, the
arrays are built only for the keys a reader asks for, and a lookup "as the
view stood at time T" is a filter ``since <= T``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetpulse.functions.text import is_json_object
from meetpulse.schema import RESULT_PAYLOAD_SCHEMA, RESULT_TOPIC_KEYS


def decode_results(results: DataFrame, keep_all: bool = False) -> DataFrame:
    """Parsed result messages: ``msg_id, topic, kafka_ts, p``.

    Values that are not JSON objects are dropped, or kept with a null ``p``
    when ``keep_all`` is set.
    """
    ok = is_json_object(F.col("value"))
    parsed = F.when(ok, F.from_json("value", RESULT_PAYLOAD_SCHEMA))
    rows = results if keep_all else results.where(ok)
    return rows.select("msg_id", "topic", "kafka_ts", parsed.alias("p"))


def result_keys(decoded: DataFrame) -> DataFrame:
    """Key field (as text) and item count of each result message."""
    key = F.lit(None).cast("string")
    for topic, field in RESULT_TOPIC_KEYS.items():
        key = F.when(F.col("topic") == topic, F.col(f"p.{field}").cast("string")).otherwise(key)
    n_items = (F.when(F.col("topic") == "data_2", F.size("p.citys"))
               .when(F.col("topic") == "data_4", F.size("p.group_ids"))
               .when(F.col("topic") == "data_5", F.size("p.event")))
    # size() of a null array is -1 under legacy settings; a missing array has no count.
    n_items = F.when(n_items >= 0, n_items)
    return decoded.select("msg_id", "topic", key.alias("key_value"),
                          n_items.cast("int").alias("n_items"))


def _topic(decoded: DataFrame, topic: str) -> DataFrame:
    return decoded.where(F.col("topic") == topic)


def parse_iso(col) -> F.Column:
    """ISO-8601 text with up to six digits of a second; null if it is no such time."""
    return F.try_to_timestamp(col)


# Normalized view rows. Every builder returns rows with ``since``.

def country_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return (_topic(decoded, "data_1").where(F.col("p.countrys").isNotNull())
            .select(F.col("p.countrys").alias("country"), F.col("kafka_ts").alias("since"),
                    *keep))


def country_city_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(country, city) pairs; a null city marks a country reported with no cities."""
    return (_topic(decoded, "data_2").where(F.col("p.country").isNotNull())
            .select(F.col("p.country").alias("country"),
                    F.explode_outer("p.citys").alias("city"), F.col("kafka_ts").alias("since"),
                    *keep))


def event_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One stored card per message, split into its id and the rest."""
    return (_topic(decoded, "data_3").where(F.col("p.event_id").isNotNull())
            .select("msg_id", F.col("p.event_id").alias("id"),
                    F.col("p.event_name").alias("event_name"),
                    parse_iso(F.col("p.time")).alias("time"),
                    F.col("p.topics").alias("topics"), F.col("p.group_name").alias("group_name"),
                    F.col("p.group_city").alias("group_city"),
                    F.col("p.group_country").alias("group_country"),
                    F.col("kafka_ts").alias("since"), *keep))


def city_group_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(city, group_id, group_name) rows with one of the two set, or neither for a
    city reported with empty lists; the two sets stay independent."""
    msgs = _topic(decoded, "data_4").where(F.col("p.city").isNotNull())
    ids = msgs.select(F.col("p.city").alias("city"), F.explode_outer("p.group_ids").alias("group_id"),
                      F.lit(None).cast("string").alias("group_name"),
                      F.col("kafka_ts").alias("since"), *keep)
    names = msgs.select(F.col("p.city").alias("city"), F.lit(None).cast("bigint").alias("group_id"),
                        F.explode("p.group_names").alias("group_name"),
                        F.col("kafka_ts").alias("since"), *keep)
    return ids.unionByName(names)


def group_card_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per card of a group, weighted by ``n`` (the card's copies)."""
    msgs = _topic(decoded, "data_5").where(F.col("p.group_id").isNotNull())
    cards = msgs.select(F.col("p.group_id").alias("group_id"), F.explode("p.event").alias("c"),
                        F.col("p.copies").alias("_copies"),
                        F.col("kafka_ts").alias("since"), *keep)
    return cards.select("group_id", F.col("c.event_id").alias("event_id"),
                        F.col("c.event_name").alias("event_name"),
                        parse_iso(F.coalesce(F.col("c.human_time"), F.col("c.time"))).alias("time"),
                        F.col("c.topics").alias("topics"), F.col("c.group_name").alias("group_name"),
                        F.col("c.group_city").alias("group_city"),
                        F.col("c.group_country").alias("group_country"),
                        F.coalesce(F.col("c.copies"), F.col("_copies"), F.lit(1))
                        .cast("bigint").alias("n"), "since", *keep)


CARD_COLUMNS = ["event_id", "event_name", "time", "topics", "group_name", "group_city",
                "group_country"]

# Compaction of normalized rows: identical elements collapse to their first
# arrival (and summed weight for cards). Each is associative, so deltas and
# compacted versions combine in any order.


def compact_countries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country").agg(F.min("since").alias("since"))


def compact_country_cities(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country", "city").agg(F.min("since").alias("since"))


def compact_events(rows: DataFrame) -> DataFrame:
    return rows


def compact_city_groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "group_id", "group_name").agg(F.min("since").alias("since"))


def compact_group_cards(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("group_id", *CARD_COLUMNS, "since")
            .agg(F.sum("n").alias("n")))


# The views as readers see them.

def countries_view(rows: DataFrame) -> DataFrame:
    return rows.select("country").distinct()


def country_cities_view(rows: DataFrame) -> DataFrame:
    return rows.groupBy("country").agg(F.sort_array(F.collect_set("city")).alias("cities"))


def events_view(rows: DataFrame) -> DataFrame:
    return rows.select("msg_id", "id", "event_name", "time", "topics", "group_name",
                       "group_city", "group_country")


def city_groups_view(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city").agg(F.sort_array(F.collect_set("group_id")).alias("group_ids"),
                                    F.sort_array(F.collect_set("group_name")).alias("group_names"))


def group_events_view(rows: DataFrame) -> DataFrame:
    return rows.groupBy("group_id", "event_id").agg(F.sum("n").alias("n_cards"))


def all_countries(rows: DataFrame) -> DataFrame:
    """One row: every country seen, ascending, as one array (empty when none)."""
    return rows.agg(F.sort_array(F.collect_set("country")).alias("countries"))
