"""Jobs over the raw feed topic: scanning, decoding, message hygiene and clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.time import calendar_parts, tumbling_window
from meetpulse.operators import approx, decode, lateness, quarantine
from meetpulse.operators.decode import RECORD_COLUMNS
from meetpulse.plans.common import latest_states, messages, records
from meetpulse.session import ensure_checkpoint_dir, ensure_utc, new_work_dir
from meetpulse.sources.messages import as_text, stream_messages
from meetpulse.sources.paths import table_path
from meetpulse.streaming.view_store import ViewStore


def scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic, payload as UTF-8 text; nothing parsed or dropped."""
    return as_text(messages(spark, tables_dir))


def decode_rsvps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed RSVP records, one per message whose payload is a JSON object."""
    return records(spark, tables_dir).select(*RECORD_COLUMNS)


def dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ``msg_id`` and copy count of every distinct payload."""
    return decode.dedupe_redelivered(messages(spark, tables_dir))


def epoch_ms_to_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSVP and event times of each record as timestamps floored to the second."""
    return records(spark, tables_dir).select("msg_id", "rsvp_time", "event_time")


def calendar_parts_of_rsvps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, day of month and hour of each record's RSVP time."""
    return records(spark, tables_dir).select("msg_id", "rsvp_time", *calendar_parts("rsvp_time"))


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epoch-aligned 10-hour event-time window of each record."""
    w = tumbling_window("event_time")
    return (records(spark, tables_dir).where(F.col("event_time").isNotNull())
            .select("msg_id", "event_time", w.start.alias("window_start"),
                    w.end.alias("window_end")))


def approx_members_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members per country across the feed."""
    return approx.approx_distinct_by_country(records(spark, tables_dir), "member_id",
                                             "est_members")


def approx_cities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct group cities per country across the feed."""
    return approx.approx_distinct_by_country(records(spark, tables_dir), "group_city",
                                             "est_cities")


def publish_json_lines(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Land raw lines: valid JSON goes to the message sink, the rest to quarantine.

    Blank lines are skipped. Returns every landed line with its status, read
    back from where it was stored.
    """
    work = work_dir or new_work_dir(spark, "publish_json_lines")
    lines = decode.publish_status(messages(spark, tables_dir))
    # One pass over the topic writes both, each to a folder of its own.
    lines.write.mode("overwrite").partitionBy("status").parquet(f"{work}/lines")
    stored = spark.read.schema(lines.schema).parquet(f"{work}/lines")
    return stored.select("msg_id", "status", "value").orderBy("msg_id")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Messages that fail validation, with the first failing reason.

    Failing messages go to a quarantine table; the others pass on unchanged
    to the accepted topic copy.
    """
    work = work_dir or new_work_dir(spark, "quarantine_bad_messages")
    checked = quarantine.quarantine_reasons(messages(spark, tables_dir)).withColumn(
        "accepted", F.col("reason").isNull())
    checked.write.mode("overwrite").partitionBy("accepted").parquet(f"{work}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{work}/checked")
    return stored.where("not accepted").select("msg_id", "reason")


def _lateness_inputs(spark: SparkSession, tables_dir: str):
    """The decoded arrivals and the watermark of every batch.

    The arrivals are decoded once and checkpointed to the shared folder, so
    both passes read the narrow projection instead of parsing the feed again.
    """
    ensure_checkpoint_dir(spark)
    msgs = messages(spark, tables_dir)
    timed = lateness.arrivals(decode.decode_records(msgs)).checkpoint(eager=True)
    return timed, lateness.batch_watermarks(timed, msgs)


def watermark_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a 10-hour event-time watermark drops, with hourly arrival batches."""
    timed, marks = _lateness_inputs(spark, tables_dir)
    late = lateness.late_records(timed, marks)
    return late.where("dropped").select("msg_id", "event_time", "window_start", "batch_hour")


def watermark_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly arrival batch: the watermark in force and how many records it drops."""
    timed, marks = _lateness_inputs(spark, tables_dir)
    return lateness.dropped_per_batch(timed, marks)


LATEST_SCHEMA = T.StructType([
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("latest", T.StructType([
        T.StructField("mtime", T.LongType()), T.StructField("msg_id", T.LongType()),
        T.StructField("response", T.StringType()), T.StructField("member_id", T.LongType()),
        T.StructField("event_id", T.StringType())])),
    T.StructField("n_messages", T.LongType()),
])


def latest_rsvp_response(spark: SparkSession, tables_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Upsert RSVP changes from the feed stream into a keyed RSVP table.

    Each micro-batch's changes are stored under its batch id and folded on
    read (greatest ``(mtime, msg_id)`` wins; message counts add up), so a
    replayed batch never counts twice.
    """
    work = work_dir or new_work_dir(spark, "latest_rsvp_response")
    store = ViewStore(spark, f"{work}/rsvps", LATEST_SCHEMA, decode.upsert_latest)
    ensure_utc(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write_delta(decode.rsvp_changes(decode.decode_records(batch)), batch_id)

    stream = stream_messages(spark, table_path(tables_dir, "rsvp_messages"))
    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", f"{work}/checkpoints/rsvps")
              .trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    return decode.latest_columns(store.rows())


def event_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people to expect at each event, by the latest answer of every RSVP."""
    latest = latest_states(spark, tables_dir, event_id="event.event_id", response="response",
                           guests="guests")
    going = F.count_if(F.col("response") == "yes")
    guests = F.coalesce(F.sum(F.when(F.col("response") == "yes", F.col("guests"))), F.lit(0))
    return (latest.where(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(going.alias("going"), F.count_if(F.col("response") == "no").alias("declined"),
                 guests.alias("guests"), (going + guests).alias("headcount")))


def response_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: how many distinct RSVPs it received and how many of them were
    sent with both answers (``yes`` and ``no``) over the feed."""
    recs = records(spark, tables_dir).where(F.col("rsvp_id").isNotNull())
    per_rsvp = recs.groupBy("event_id", "rsvp_id").agg(
        F.countDistinct("response").alias("_answers"),
        F.max((F.col("response") == "yes").cast("int")).alias("_yes"),
        F.max((F.col("response") == "no").cast("int")).alias("_no"))
    return per_rsvp.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rsvps"),
        F.sum(((F.col("_yes") == 1) & (F.col("_no") == 1)).cast("bigint")).alias("flipped"))


def arrival_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: how long after their RSVP time records arrived.

    Columns: arrival_hour, records, p50_s, p95_s and max_s (lag in seconds;
    percentiles from the mergeable quantile sketch). The spread of this lag is
    what a watermark delay on the RSVP clock has to cover.
    """
    from meetpulse.functions.time import hour_floor
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("rsvp_time")) / F.lit(1_000_000)
    recs = records(spark, tables_dir).where(F.col("rsvp_time").isNotNull()).select(
        hour_floor("kafka_ts").alias("arrival_hour"), lag.alias("lag"))
    return recs.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", 0.5).alias("p50_s"),
        F.percentile_approx("lag", 0.95).alias("p95_s"),
        F.max("lag").alias("max_s"))


# Reference SQL (DuckDB dialect): payloads grouped by their exact bytes.
DEDUPE_REDELIVERED_SQL = """
SELECT min(msg_id) AS msg_id, count(*) AS copies FROM rsvp_messages
WHERE value IS NOT NULL GROUP BY value
"""


def event_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: how far ahead of the event its RSVPs are made.

    Columns: country, rsvps (records with both times), p50_h, p90_h and max_h
    (event time minus RSVP time, in hours; negative when the RSVP came after
    the event started). Far-ahead RSVPs are what push an event-time watermark
    past nearer events.
    """
    lead = (F.unix_seconds("event_time") - F.unix_seconds("rsvp_time")) / F.lit(3600.0)
    recs = (records(spark, tables_dir)
            .where(F.col("event_time").isNotNull() & F.col("rsvp_time").isNotNull())
            .select(F.col("group_country").alias("country"), lead.alias("lead")))
    return recs.groupBy("country").agg(
        F.count(F.lit(1)).alias("rsvps"),
        F.percentile_approx("lead", 0.5).alias("p50_h"),
        F.percentile_approx("lead", 0.9).alias("p90_h"),
        F.max("lead").alias("max_h"))
