"""Folding the result topics into cumulative keyed views, and lookups against them.

The result topics are read as a stream; each micro-batch is decoded once and
written as a delta of every view it touches, under its batch id (see
``ViewStore``). Reading a view merges the stored version with later deltas,
so the answer does not depend on how the input was split into batches, and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.keys import with_keys
from meetpulse.operators import lookups, results
from meetpulse.plans.common import table
from meetpulse.schema import RESULT_MESSAGE_SCHEMA
from meetpulse.session import ensure_utc, new_work_dir
from meetpulse.sources.messages import stream_landed
from meetpulse.sources.paths import table_path
from meetpulse.streaming.sinks import start_table_sink
from meetpulse.streaming.view_store import ViewStore

TS = T.TimestampType()

# Normalized row schema, builder and compaction of each view.
VIEWS = {
    "countries": (
        T.StructType([T.StructField("country", T.StringType()), T.StructField("since", TS)]),
        results.country_rows, results.compact_countries),
    "country_cities": (
        T.StructType([T.StructField("country", T.StringType()),
                      T.StructField("city", T.StringType()), T.StructField("since", TS)]),
        results.country_city_rows, results.compact_country_cities),
    "events": (
        T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("id", T.StringType()),
                      T.StructField("event_name", T.StringType()), T.StructField("time", TS),
                      T.StructField("topics", T.ArrayType(T.StringType())),
                      T.StructField("group_name", T.StringType()),
                      T.StructField("group_city", T.StringType()),
                      T.StructField("group_country", T.StringType()),
                      T.StructField("since", TS)]),
        results.event_rows, results.compact_events),
    "city_groups": (
        T.StructType([T.StructField("city", T.StringType()),
                      T.StructField("group_id", T.LongType()),
                      T.StructField("group_name", T.StringType()), T.StructField("since", TS)]),
        results.city_group_rows, results.compact_city_groups),
    "group_cards": (
        T.StructType([T.StructField("group_id", T.LongType()),
                      T.StructField("event_id", T.StringType()),
                      T.StructField("event_name", T.StringType()), T.StructField("time", TS),
                      T.StructField("topics", T.ArrayType(T.StringType())),
                      T.StructField("group_name", T.StringType()),
                      T.StructField("group_city", T.StringType()),
                      T.StructField("group_country", T.StringType()),
                      T.StructField("since", TS), T.StructField("n", T.LongType())]),
        results.group_card_rows, results.compact_group_cards),
}


# The result topic that feeds each view.
VIEW_TOPICS = {"countries": "data_1", "country_cities": "data_2", "events": "data_3",
               "city_groups": "data_4", "group_cards": "data_5"}


VIEW_KEYS = {"countries": "country", "country_cities": "country", "events": "id",
             "city_groups": "city", "group_cards": "group_id"}


def view_store(spark: SparkSession, work: str, name: str) -> ViewStore:
    schema, _build, compact = VIEWS[name]
    return ViewStore(spark, f"{work}/views/{name}", schema, compact, VIEW_KEYS[name])


def fold_result_stream(spark: SparkSession, source: str, work: str,
                       names: list[str] | None = None,
                       max_files: int | None = None) -> dict[str, ViewStore]:
    """Drain the result topics at ``source`` into the named views under ``work``."""
    return fold_results(spark, stream_messages_of_results(spark, source, max_files), work, names)


def fold_results(spark: SparkSession, stream: DataFrame, work: str,
                 names: list[str] | None = None) -> dict[str, ViewStore]:
    """Drain a stream of result messages into the named views under ``work``.

    Stops when the available input is consumed; a later call with the same
    ``work`` resumes from the checkpoint.
    """
    ensure_utc(spark)
    names = names or list(VIEWS)
    stores = {n: view_store(spark, work, n) for n in names}

    def fold(batch: DataFrame, batch_id: int) -> None:
        decoded = results.decode_results(batch)
        if len(stores) > 1:
            decoded.persist()
        try:
            for n, store in stores.items():
                store.write_delta(VIEWS[n][1](decoded), batch_id)
        finally:
            decoded.unpersist()

    wanted = stream.where(F.col("topic").isin([VIEW_TOPICS[n] for n in names]))
    writer = (wanted.writeStream.foreachBatch(fold)
              .option("checkpointLocation", f"{work}/checkpoints/fold-{'-'.join(names)}")
              .trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    return stores


def stream_messages_of_results(spark: SparkSession, source: str,
                               max_files: int | None = None) -> DataFrame:
    """The landed result topics as a stream."""
    return stream_landed(spark, source, RESULT_MESSAGE_SCHEMA, max_files_per_trigger=max_files)


def _folded(spark: SparkSession, tables_dir: str, name: str,
            work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_work_dir(spark, f"merge_{name}")
    stores = fold_result_stream(spark, table_path(tables_dir, "result_messages"), work, [name])
    return stores[name].rows()


def merge_countries(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The cumulative set of countries, one row each."""
    return results.countries_view(_folded(spark, tables_dir, "countries", work_dir))


def merge_country_cities(spark: SparkSession, tables_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Per country, the union of all cities reported for it."""
    return results.country_cities_view(_folded(spark, tables_dir, "country_cities", work_dir))


def merge_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every stored event card, split into its id and the rest."""
    return results.events_view(_folded(spark, tables_dir, "events", work_dir))


def merge_city_groups(spark: SparkSession, tables_dir: str,
                      work_dir: str | None = None) -> DataFrame:
    """Per city, the separate unions of group ids and group names."""
    return results.city_groups_view(_folded(spark, tables_dir, "city_groups", work_dir))


def merge_group_events(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Per group and event id, the number of stored cards (repeats kept)."""
    return results.group_events_view(_folded(spark, tables_dir, "group_cards", work_dir))


def all_countries(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """One row: every country the stream has seen."""
    return results.all_countries(_folded(spark, tables_dir, "countries", work_dir))


# Point-in-time lookups. View rows carry the time of their arrival, so requests are
# answered from stored views (``views_dir``, the work folder of the job that folds them) or,
# without any, from the batch-decoded topic. Either way only the keys asked for are folded.

def _rows(spark: SparkSession, tables_dir: str, name: str, views_dir: str | None) -> DataFrame:
    """View rows of the keys that were asked for: each element once, with its first arrival."""
    schema, build, compact = VIEWS[name]
    asked = lookups.requested_keys(_requests(spark, tables_dir), name)
    if views_dir:
        return view_store(spark, views_dir, name).rows(keys=asked)
    messages = table(spark, tables_dir, "result_messages")
    rows = build(results.decode_results(messages.where(F.col("topic") == VIEW_TOPICS[name])))
    return compact(rows if asked is None else with_keys(rows, VIEW_KEYS[name], asked))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "api_requests")


def cities_for_country(spark: SparkSession, tables_dir: str,
                       views_dir: str | None = None) -> DataFrame:
    """For each logged cities-for-country request, the cities stored at its time."""
    return lookups.cities_for_country(_requests(spark, tables_dir),
                                      _rows(spark, tables_dir, "country_cities", views_dir))


def groups_for_city(spark: SparkSession, tables_dir: str,
                    views_dir: str | None = None) -> DataFrame:
    """For each logged city lookup, the city's group ids and names at its time."""
    return lookups.groups_for_city(_requests(spark, tables_dir),
                                   _rows(spark, tables_dir, "city_groups", views_dir))


def event_by_id(spark: SparkSession, tables_dir: str, views_dir: str | None = None) -> DataFrame:
    """For each logged event lookup, the first stored card of the event at its time."""
    return lookups.event_by_id(_requests(spark, tables_dir),
                               _rows(spark, tables_dir, "events", views_dir))


def events_for_group(spark: SparkSession, tables_dir: str,
                     views_dir: str | None = None) -> DataFrame:
    """For each logged group lookup, the group's stored cards and events at its time."""
    return lookups.events_for_group(_requests(spark, tables_dir),
                                    _rows(spark, tables_dir, "group_cards", views_dir))


def api_lookup_batch(spark: SparkSession, tables_dir: str,
                     views_dir: str | None = None) -> DataFrame:
    """Answer size of every logged streaming lookup, as the views stood at its time."""
    return lookups.api_lookup_batch(_requests(spark, tables_dir), *(
        _rows(spark, tables_dir, name, views_dir) for name in VIEWS))


def store_views(spark: SparkSession, tables_dir: str, views_dir: str) -> None:
    """Fold the result topics into the five views under ``views_dir``, ready for lookups."""
    for store in fold_result_stream(spark, table_path(tables_dir, "result_messages"),
                                    views_dir).values():
        store.compact()


def unanswered_lookups(spark: SparkSession, tables_dir: str,
                       views_dir: str | None = None) -> DataFrame:
    """Logged lookups whose key no stored view has, and the key that was probably meant.

    Only the key indexes of the views are read. Without ``views_dir`` they are stored first.
    """
    if views_dir is None:
        views_dir = new_work_dir(spark, "unanswered_lookups")
        store_views(spark, tables_dir, views_dir)
    return lookups.unanswered(_requests(spark, tables_dir), {
        name: view_store(spark, views_dir, name).key_index() for name in lookups.KEYED_ROUTES})


def read_result_stream(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Decode the five result topics as a stream until drained; key and item count per message."""
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "read_result_stream")
    stream = stream_messages_of_results(spark, table_path(tables_dir, "result_messages"))
    # Every message gets a row; one that is not a JSON object has no key.
    keyed = results.result_keys(results.decode_results(stream, keep_all=True))
    start_table_sink(keyed, f"{work}/decoded", f"{work}/checkpoints/decoded").awaitTermination()
    return spark.read.parquet(f"{work}/decoded")


def view_summary(stores: dict[str, ViewStore]) -> DataFrame:
    """Per view: its number of keys and of stored rows."""
    parts = []
    for name, store in stores.items():
        rows = store.rows()
        parts.append(rows.agg(F.countDistinct(VIEW_KEYS[name]).alias("keys"),
                              F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("view"), "keys", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def views_from_results(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Drain the five result topics into their cumulative views and compact them."""
    work = work_dir or new_work_dir(spark, "views_from_results")
    stores = fold_result_stream(spark, table_path(tables_dir, "result_messages"), work)
    for store in stores.values():
        store.compact()
    return view_summary(stores)


def compact_view_deltas(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Store each arrival day's view changes apart by batch id, merge them on
    read, and compact them into a new version of every view.

    The deltas of all batches are written in one distributed pass (each batch
    id is one partition folder), so backfilling many batches costs one job.
    Returns, per view, the merged-on-read key and row counts next to those of
    the compacted version; the two agree.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "compact_view_deltas")
    day_id = F.datediff(F.to_date("kafka_ts"), F.lit("1970-01-01").cast("date")).cast("bigint")
    decoded = (results.decode_results(table(spark, tables_dir, "result_messages"))
               .withColumn("batch_id", day_id).persist())
    stores = {}
    try:
        for name, (_schema, build, _compact) in VIEWS.items():
            stores[name] = view_store(spark, work, name)
            stores[name].write_batches(build(decoded, keep=("batch_id",)))
    finally:
        decoded.unpersist()
    # One small row per view, taken before compaction.
    merged = spark.createDataFrame(view_summary(stores).collect(), "view string, merged_keys "
                                   "bigint, merged_rows bigint")
    for store in stores.values():
        store.compact()
    return merged.join(view_summary(stores), "view")


# Reference SQL (DuckDB dialect) stating what the view and decoding jobs return.

_OBJECTS = """
SELECT msg_id, topic, kafka_ts, value FROM result_messages
WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
"""

MERGE_COUNTRIES_SQL = f"""
SELECT DISTINCT json_extract_string(value, '$.countrys') AS country
FROM ({_OBJECTS}) WHERE topic = 'data_1' AND json_extract_string(value, '$.countrys') IS NOT NULL
"""

ALL_COUNTRIES_SQL = f"""
SELECT coalesce(list_sort(list(country)), []::VARCHAR[]) AS countries FROM ({MERGE_COUNTRIES_SQL})
"""

MERGE_COUNTRY_CITIES_SQL = f"""
WITH m AS (SELECT json_extract_string(value, '$.country') AS country,
                  json_extract_string(value, '$.citys[*]') AS citys
           FROM ({_OBJECTS}) WHERE topic = 'data_2'
             AND json_extract_string(value, '$.country') IS NOT NULL),
     pairs AS (SELECT country, unnest(citys) AS city FROM m)
SELECT k.country,
       coalesce(list_sort(list(DISTINCT p.city) FILTER (WHERE p.city IS NOT NULL)),
                []::VARCHAR[]) AS cities
FROM (SELECT DISTINCT country FROM m) k LEFT JOIN pairs p ON p.country = k.country
GROUP BY k.country
"""

MERGE_CITY_GROUPS_SQL = f"""
WITH m AS (SELECT json_extract_string(value, '$.city') AS city,
                  json_extract(value, '$.group_ids[*]') AS ids,
                  json_extract_string(value, '$.group_names[*]') AS names
           FROM ({_OBJECTS}) WHERE topic = 'data_4'
             AND json_extract_string(value, '$.city') IS NOT NULL),
     ids AS (SELECT city, unnest(ids)::BIGINT AS group_id FROM m),
     names AS (SELECT city, unnest(names) AS group_name FROM m)
SELECT k.city,
       coalesce((SELECT list_sort(list(DISTINCT group_id)) FROM ids
                 WHERE ids.city = k.city AND group_id IS NOT NULL), []::BIGINT[]) AS group_ids,
       coalesce((SELECT list_sort(list(DISTINCT group_name)) FROM names
                 WHERE names.city = k.city AND group_name IS NOT NULL), []::VARCHAR[])
         AS group_names
FROM (SELECT DISTINCT city FROM m) k
"""

MERGE_GROUP_EVENTS_SQL = f"""
WITH cards AS (
  SELECT json_extract(value, '$.group_id')::BIGINT AS group_id,
         unnest(json_extract(value, '$.event[*]')) AS card
  FROM ({_OBJECTS}) WHERE topic = 'data_5' AND json_extract(value, '$.group_id') IS NOT NULL
    AND json_type(json_extract(value, '$.group_id')) <> 'NULL')
SELECT group_id, json_extract_string(card, '$.event_id') AS event_id,
       sum(coalesce(json_extract(card, '$.copies')::BIGINT, 1)) AS n_cards
FROM cards GROUP BY ALL
"""

READ_RESULT_STREAM_SQL = """
SELECT msg_id, topic,
       CASE WHEN NOT (json_valid(value) AND json_type(value::JSON) = 'OBJECT') THEN NULL
            WHEN topic = 'data_1' THEN json_extract_string(value, '$.countrys')
            WHEN topic = 'data_2' THEN json_extract_string(value, '$.country')
            WHEN topic = 'data_3' THEN json_extract_string(value, '$.event_id')
            WHEN topic = 'data_4' THEN json_extract_string(value, '$.city')
            WHEN topic = 'data_5' THEN json_extract_string(value, '$.group_id') END AS key_value,
       CASE WHEN NOT (json_valid(value) AND json_type(value::JSON) = 'OBJECT') THEN NULL
            WHEN topic = 'data_2' AND json_type(value::JSON, '$.citys') = 'ARRAY'
              THEN json_array_length(value::JSON, '$.citys')::INTEGER
            WHEN topic = 'data_4' AND json_type(value::JSON, '$.group_ids') = 'ARRAY'
              THEN json_array_length(value::JSON, '$.group_ids')::INTEGER
            WHEN topic = 'data_5' AND json_type(value::JSON, '$.event') = 'ARRAY'
              THEN json_array_length(value::JSON, '$.event')::INTEGER END AS n_items
FROM result_messages
"""

MERGE_EVENTS_SQL = f"""
SELECT msg_id, json_extract_string(value, '$.event_id') AS id,
       json_extract_string(value, '$.event_name') AS event_name,
       CAST(rtrim(json_extract_string(value, '$.time'), 'Z') AS TIMESTAMP) AS time,
       CASE WHEN json_type(value::JSON, '$.topics') = 'ARRAY'
            THEN json_extract_string(value, '$.topics[*]') END AS topics,
       json_extract_string(value, '$.group_name') AS group_name,
       json_extract_string(value, '$.group_city') AS group_city,
       json_extract_string(value, '$.group_country') AS group_country
FROM ({_OBJECTS}) WHERE topic = 'data_3' AND json_extract_string(value, '$.event_id') IS NOT NULL
"""


def _requests_sql(route: str) -> str:
    return (f"SELECT request_id, requested_at, arg FROM api_requests "
            f"WHERE route = '/streaming/{route}/'")


CITIES_FOR_COUNTRY_SQL = f"""
WITH m AS (SELECT kafka_ts, json_extract_string(value, '$.country') AS country,
                  coalesce(json_extract_string(value, '$.citys[*]'), []) AS citys
           FROM ({_OBJECTS}) WHERE topic = 'data_2'
             AND json_extract_string(value, '$.country') IS NOT NULL),
     c AS (SELECT country, kafka_ts,
                  unnest(CASE WHEN len(citys) = 0 THEN [NULL] ELSE citys END) AS city FROM m)
SELECT r.request_id, r.arg AS country,
       coalesce(list_sort(list(DISTINCT c.city) FILTER (WHERE c.city IS NOT NULL)),
                []::VARCHAR[]) AS cities
FROM ({_requests_sql('cities_for_country')}) r
JOIN c ON c.country = r.arg AND c.kafka_ts <= r.requested_at
GROUP BY r.request_id, r.arg
"""

GROUPS_FOR_CITY_SQL = f"""
WITH m AS (SELECT kafka_ts, json_extract_string(value, '$.city') AS city,
                  json_extract(value, '$.group_ids[*]') AS ids,
                  json_extract_string(value, '$.group_names[*]') AS names
           FROM ({_OBJECTS}) WHERE topic = 'data_4'
             AND json_extract_string(value, '$.city') IS NOT NULL),
     g AS (SELECT city, kafka_ts, unnest(ids)::BIGINT AS gid, NULL AS gname FROM m
           UNION ALL SELECT city, kafka_ts, NULL, unnest(names) FROM m
           UNION ALL SELECT city, kafka_ts, NULL, NULL FROM m)
SELECT r.request_id, r.arg AS city,
       coalesce(list_sort(list(DISTINCT g.gid) FILTER (WHERE g.gid IS NOT NULL)),
                []::BIGINT[]) AS group_ids,
       coalesce(list_sort(list(DISTINCT g.gname) FILTER (WHERE g.gname IS NOT NULL)),
                []::VARCHAR[]) AS group_names
FROM ({_requests_sql('city_group')}) r
JOIN g ON g.city = r.arg AND g.kafka_ts <= r.requested_at
GROUP BY r.request_id, r.arg
"""

EVENT_BY_ID_SQL = f"""
WITH e AS (SELECT m.*, o.kafka_ts FROM ({MERGE_EVENTS_SQL}) m
           JOIN result_messages o USING (msg_id))
SELECT request_id, event_id, event_name, time, topics, group_name, group_city, group_country
FROM (SELECT r.request_id, e.id AS event_id, e.event_name, e.time, e.topics, e.group_name,
             e.group_city, e.group_country,
             row_number() OVER (PARTITION BY r.request_id ORDER BY e.msg_id) AS rn
      FROM ({_requests_sql('event_id')}) r
      JOIN e ON e.id = r.arg AND e.kafka_ts <= r.requested_at)
WHERE rn = 1
"""

EVENTS_FOR_GROUP_SQL = f"""
WITH r AS (SELECT request_id, requested_at, TRY_CAST(trim(arg) AS BIGINT) AS gid
           FROM ({_requests_sql('group_event')})
           WHERE regexp_full_match(trim(arg), '[+-]?[0-9]+')),
     cards AS (SELECT kafka_ts, json_extract(value, '$.group_id')::BIGINT AS group_id,
                      unnest(json_extract(value, '$.event[*]')) AS card
               FROM ({_OBJECTS}) WHERE topic = 'data_5'
                 AND json_type(json_extract(value, '$.group_id')) NOT IN ('NULL'))
SELECT r.request_id, c.group_id,
       sum(coalesce(json_extract(c.card, '$.copies')::BIGINT, 1)) AS n_cards,
       count(DISTINCT json_extract_string(c.card, '$.event_id')) AS n_events
FROM r JOIN cards c ON c.group_id = r.gid AND c.kafka_ts <= r.requested_at
GROUP BY r.request_id, c.group_id
"""

API_LOOKUP_BATCH_SQL = f"""
WITH reqs AS (SELECT request_id, route, requested_at FROM api_requests
              WHERE starts_with(route, '/streaming/')),
     countries AS (SELECT json_extract_string(value, '$.countrys') AS country,
                          min(kafka_ts) AS since
                   FROM ({_OBJECTS}) WHERE topic = 'data_1'
                     AND json_extract_string(value, '$.countrys') IS NOT NULL GROUP BY 1),
     answered AS (
       SELECT r.request_id, count(c.country) AS n FROM reqs r
       LEFT JOIN countries c ON c.since <= r.requested_at
       WHERE r.route = '/streaming/all_countries/' GROUP BY r.request_id
       UNION ALL SELECT request_id, len(cities) FROM ({CITIES_FOR_COUNTRY_SQL})
       UNION ALL SELECT request_id, 1 FROM ({EVENT_BY_ID_SQL})
       UNION ALL SELECT request_id, len(group_ids) FROM ({GROUPS_FOR_CITY_SQL})
       UNION ALL SELECT request_id, n_cards FROM ({EVENTS_FOR_GROUP_SQL}))
SELECT r.request_id, r.route, coalesce(a.n, 0) > 0 AS found,
       coalesce(a.n, 0)::BIGINT AS n_items
FROM reqs r LEFT JOIN answered a USING (request_id)
"""
