"""Streaming jobs over the feed topic.

Each job reads the landed topic as a stream, runs one view to its result
topic with its own checkpoint, and drains the available input
(``availableNow``) before returning the committed output. Started again with
the same ``work_dir``, a job resumes from its checkpoint: nothing already
emitted is lost or emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.text import payload_text
from meetpulse.operators.decode import decode_records
from meetpulse.session import ensure_utc, new_work_dir
from meetpulse.sources.messages import stream_messages
from meetpulse.sources.paths import table_path
from meetpulse.streaming import feed_views
from meetpulse.streaming.sinks import TopicSink, start_table_sink

WINDOW_FIELDS = [T.StructField("window_start", T.TimestampType()),
                 T.StructField("window_end", T.TimestampType())]


def _feed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
                 feed: dict | None = None) -> DataFrame:
    """The feed topic as a stream: the landed table, or ``feed`` when given
    (``{"location": topic, "fmt": "kafka", "options": {...}}``)."""
    ensure_utc(spark)
    if feed:
        return stream_messages(spark, feed["location"], feed.get("fmt", "kafka"),
                               feed.get("options"), max_files)
    return stream_messages(spark, table_path(tables_dir, "rsvp_messages"),
                           max_files_per_trigger=max_files)


def _records_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None,
                    feed: dict | None = None) -> DataFrame:
    return decode_records(_feed_stream(spark, tables_dir, max_files, feed))


def _dir(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir or new_work_dir(spark, job)


def _run_topic(spark: SparkSession, values: DataFrame, work: str, topic: str) -> TopicSink:
    sink = TopicSink(f"{work}/topics/{topic}")
    sink.start(values, f"{work}/checkpoints/{topic}").awaitTermination()
    return sink


def _read_json(spark: SparkSession, sink: TopicSink, schema: T.StructType) -> DataFrame:
    return sink.read(spark).select(F.from_json("value", schema).alias("j")).select("j.*")


def stream_messages_job(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """The topic read as a stream into a Parquet copy, each message exactly once."""
    work = _dir(spark, "stream_messages", work_dir)
    msgs = _feed_stream(spark, tables_dir).select(
        "msg_id", "kafka_partition", "kafka_offset", "kafka_ts",
        payload_text("value").alias("value"))
    start_table_sink(msgs, f"{work}/messages", f"{work}/checkpoints/messages").awaitTermination()
    return spark.read.parquet(f"{work}/messages")


def stream_countries(spark: SparkSession, tables_dir: str,
                     work_dir: str | None = None) -> DataFrame:
    """Each group country once, written to result topic ``data_1``."""
    work = _dir(spark, "stream_countries", work_dir)
    out = feed_views.countries_json(feed_views.countries(_records_stream(spark, tables_dir)))
    sink = _run_topic(spark, out, work, "data_1")
    schema = T.StructType([T.StructField("countrys", T.StringType())])
    return _read_json(spark, sink, schema).select(F.col("countrys").alias("country"))


def _country_cities(spark, tables_dir, work_dir, clock, job, max_files=None):
    work = _dir(spark, job, work_dir)
    view = feed_views.country_cities(_records_stream(spark, tables_dir, max_files), clock)
    sink = _run_topic(spark, feed_views.country_cities_json(view), work, "data_2")
    schema = T.StructType([T.StructField("country", T.StringType()),
                           T.StructField("citys", T.ArrayType(T.StringType()))] + WINDOW_FIELDS)
    return _read_json(spark, sink, schema).select(
        "country", "window_start", "window_end",
        F.coalesce("citys", F.array().cast("array<string>")).alias("cities"))


def stream_country_cities(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Distinct cities per country per closed event-time window (topic ``data_2``).

    ``max_files`` bounds the landed files read per micro-batch.
    """
    return _country_cities(spark, tables_dir, work_dir, "event_time", "stream_country_cities",
                           max_files)


def stream_country_cities_rsvp_clock(spark: SparkSession, tables_dir: str,
                                     work_dir: str | None = None) -> DataFrame:
    """As ``stream_country_cities``, with windows on the RSVP time."""
    return _country_cities(spark, tables_dir, work_dir, "rsvp_time",
                           "stream_country_cities_rsvp_clock")


def _city_groups(spark, tables_dir, work_dir, clock, job):
    work = _dir(spark, job, work_dir)
    view = feed_views.city_groups(_records_stream(spark, tables_dir), clock)
    sink = _run_topic(spark, feed_views.city_groups_json(view), work, "data_4")
    schema = T.StructType([T.StructField("city", T.StringType()),
                           T.StructField("group_ids", T.ArrayType(T.LongType())),
                           T.StructField("group_names", T.ArrayType(T.StringType()))]
                          + WINDOW_FIELDS)
    return _read_json(spark, sink, schema).select(
        "city", "window_start", "window_end",
        F.coalesce("group_ids", F.array().cast("array<bigint>")).alias("group_ids"),
        F.coalesce("group_names", F.array().cast("array<string>")).alias("group_names"))


def stream_city_groups(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Distinct group ids and names per city per closed event-time window (``data_4``)."""
    return _city_groups(spark, tables_dir, work_dir, "event_time", "stream_city_groups")


def stream_city_groups_rsvp_clock(spark: SparkSession, tables_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    """As ``stream_city_groups``, with windows on the RSVP time."""
    return _city_groups(spark, tables_dir, work_dir, "rsvp_time", "stream_city_groups_rsvp_clock")


GROUP_CARDS_SCHEMA = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("event", T.ArrayType(T.StructType([T.StructField("event_id", T.StringType()),
                                                     T.StructField("copies", T.LongType())]))),
] + WINDOW_FIELDS)


def stream_group_events(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Cards per group per closed event-time window (``data_5``), flattened to
    one row per (group, window, event id) with the number of cards."""
    work = _dir(spark, "stream_group_events", work_dir)
    view = feed_views.group_card_lists(_records_stream(spark, tables_dir), "event_time")
    sink = _run_topic(spark, feed_views.group_cards_json(view), work, "data_5")
    msgs = _read_json(spark, sink, GROUP_CARDS_SCHEMA)
    cards = msgs.select("group_id", "window_start", "window_end", F.explode("event").alias("c"))
    return (cards.groupBy("group_id", "window_start", "window_end",
                          F.col("c.event_id").alias("event_id"))
            .agg(F.sum(F.coalesce("c.copies", F.lit(1))).alias("n_cards")))


CARD_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("rsvp_id", T.LongType()),
])


def stream_event_cards(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """One event card per RSVP (topic ``data_3``), tagged with its source message id."""
    work = _dir(spark, "stream_event_cards", work_dir)
    cards = feed_views.event_cards(_records_stream(spark, tables_dir))
    sink = _run_topic(spark, feed_views.event_cards_json(cards, with_msg_id=True), work, "data_3")
    return _read_json(spark, sink, CARD_SCHEMA)


def stream_json_sink(spark: SparkSession, tables_dir: str,
                     work_dir: str | None = None) -> DataFrame:
    """Event cards written as unkeyed JSON text, one checkpoint per query."""
    work = _dir(spark, "stream_json_sink", work_dir)
    cards = feed_views.event_cards(_records_stream(spark, tables_dir))
    sink = _run_topic(spark, feed_views.event_cards_json(cards), work, "cards")
    return sink.read(spark)


RESULT_TOPICS = {
    "data_1": lambda recs: feed_views.countries_json(feed_views.countries(recs)),
    "data_2": lambda recs: feed_views.country_cities_json(feed_views.country_cities(recs)),
    "data_3": lambda recs: feed_views.event_cards_json(feed_views.event_cards(recs)),
    "data_4": lambda recs: feed_views.city_groups_json(feed_views.city_groups(recs)),
    "data_5": lambda recs: feed_views.group_cards_json(feed_views.group_card_lists(recs)),
}


def start_result_topics(records: DataFrame, work: str, available_now: bool = True,
                        topics: dict | None = None, kafka_options: dict | None = None) -> dict:
    """Start the five views side by side, each to its own topic and checkpoint.

    Topics are folders under ``work``, or Kafka topics of the same names when
    ``kafka_options`` (at least ``kafka.bootstrap.servers``) are given.
    """
    started = {}
    for topic, build in (topics or RESULT_TOPICS).items():
        sink = (TopicSink(topic, "kafka", dict(kafka_options)) if kafka_options
                else TopicSink(f"{work}/topics/{topic}"))
        started[topic] = (sink, sink.start(build(records), f"{work}/checkpoints/{topic}",
                                           available_now=available_now, name=None))
    return started


def land_records(spark: SparkSession, tables_dir: str, work: str,
                 available_now: bool = True, feed: dict | None = None) -> DataFrame:
    """Decode the feed once into a typed record table and stream from it.

    The five views then share one JSON parse per message instead of parsing
    the feed five times. The table is written by an exactly-once file sink with
    its own checkpoint; the returned stream reads its committed files.
    """
    records = _records_stream(spark, tables_dir, feed=feed)
    query = start_table_sink(records, f"{work}/records", f"{work}/checkpoints/records",
                             available_now=available_now)
    if available_now:
        query.awaitTermination()
    return spark.readStream.schema(records.schema).parquet(f"{work}/records")


def stream_result_topics(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         feed: dict | None = None,
                         kafka_options: dict | None = None) -> DataFrame:
    """Run the five feed views as concurrent queries from one decoded stream.

    ``feed`` reads the feed from a broker instead of the landed table, and
    ``kafka_options`` writes the result topics to one. Returns the number of
    messages committed to each result topic.
    """
    work = _dir(spark, "stream_result_topics", work_dir)
    started = start_result_topics(land_records(spark, tables_dir, work, feed=feed), work,
                                  kafka_options=kafka_options)
    for _sink, query in started.values():
        query.awaitTermination()
    counts = [sink.read(spark).select(F.lit(topic).alias("topic")) for topic, (sink, _q)
              in started.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def feed_to_views(spark: SparkSession, tables_dir: str,
                  work_dir: str | None = None) -> DataFrame:
    """From the feed stream to the five cumulative keyed views in one job.

    Five concurrent queries, each with its own checkpoint, fold their
    micro-batches into the view stores keyed by batch id. Started again with
    the same ``work_dir`` the job resumes where it stopped. Returns the key
    and row counts of every view.
    """
    from meetpulse.plans.views import view_store, view_summary
    work = _dir(spark, "feed_to_views", work_dir)
    records = land_records(spark, tables_dir, work)
    plan = {
        "countries": (feed_views.countries(records), feed_views.country_view_rows, "append"),
        "country_cities": (feed_views.country_cities(records),
                           feed_views.country_city_view_rows, "append"),
        "events": (feed_views.event_cards(records), feed_views.event_view_rows, "append"),
        "city_groups": (feed_views.city_groups(records), feed_views.city_group_view_rows,
                        "append"),
        "group_cards": (feed_views.group_cards(records), feed_views.group_card_view_rows,
                        "append"),
    }
    stores, queries = {}, []
    for name, (view, to_rows, mode) in plan.items():
        store = view_store(spark, work, name)
        stores[name] = store

        def fold(batch: DataFrame, batch_id: int, store=store, to_rows=to_rows) -> None:
            store.write_delta(to_rows(batch), batch_id)

        writer = (view.writeStream.outputMode(mode).foreachBatch(fold)
                  .option("checkpointLocation", f"{work}/checkpoints/{name}")
                  .trigger(availableNow=True))
        queries.append(writer.start())
    for q in queries:
        q.awaitTermination()
    return view_summary(stores)
