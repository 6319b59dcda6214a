"""Keeping what a stream's watermark drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.time import hour_floor
from meetpulse.operators import lateness
from meetpulse.operators.decode import decode_records
from meetpulse.session import ensure_checkpoint_dir, ensure_utc, new_work_dir
from meetpulse.sources.messages import stream_messages
from meetpulse.sources.paths import table_path
from meetpulse.streaming.view_store import ViewStore

NAMES = ["group_country", "group_city", "group_id", "group_name", "event_id"]
HOURS = T.StructType([T.StructField("batch_hour", T.TimestampType()),
                      T.StructField("event_time", T.TimestampType())])
LATE = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("batch_hour", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
    *(T.StructField(n, T.LongType() if n == "group_id" else T.StringType()) for n in NAMES)])
ENTRIES = T.StructType([
    *(T.StructField(n, T.StringType()) for n in ("field", "key", "item")),
    T.StructField("kept_hour", T.TimestampType()), T.StructField("dropped_hour", T.TimestampType())])


class LateLedger:
    """What a watermark dropped, by micro-batch: a batch run again replaces its own rows.

    ``hours`` holds the greatest event time of each arrival hour, which gives the watermark
    in force; ``late`` the dropped records; ``entries`` when each entry was first named.
    """

    def __init__(self, spark: SparkSession, root: str):
        latest = lambda rows: rows.groupBy("batch_hour").agg(F.max("event_time").alias("event_time"))
        self.hours = ViewStore(spark, f"{root}/hours", HOURS, latest)
        self.late = ViewStore(spark, f"{root}/late", LATE, lambda rows: rows, "msg_id")
        self.entries = ViewStore(spark, f"{root}/entries", ENTRIES, lateness.first_named, "key")

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Judge the records of a micro-batch. Messages are expected in order of arrival."""
        timed = (decode_records(messages).where("event_time is not null")
                 .select("msg_id", "event_time", hour_floor("kafka_ts").alias("batch_hour"), *NAMES)
                 .checkpoint())
        self.hours.write_delta(timed, batch_id)
        hours = self.hours.rows(through=batch_id)
        marks = lateness.batch_watermarks(hours, hours.select(F.col("batch_hour").alias("kafka_ts")))
        judged = lateness.late_records(timed, marks, *NAMES)
        self.late.write_delta(judged.where("dropped"), batch_id)
        hour = F.col("batch_hour")
        self.entries.write_delta(lateness.named_entries(judged, "dropped", "batch_hour").select(
            "field", "key", "item", F.when(~F.col("dropped"), hour).alias("kept_hour"),
            F.when(F.col("dropped"), hour).alias("dropped_hour")), batch_id)


def late_corrections(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Cities, groups and events that only records dropped as late bring, and since when.

    The feed is read as a stream. Every record that a 10-hour watermark drops goes to a
    table of late records under ``work_dir``. Started again, the job goes on where it was.
    An entry that a kept record names later stays in the result.
    """
    ensure_utc(spark)
    ensure_checkpoint_dir(spark)
    work = work_dir or new_work_dir(spark, "late_corrections")
    stream = stream_messages(spark, table_path(tables_dir, "rsvp_messages"),
                             max_files_per_trigger=max_files)
    (stream.writeStream
     .foreachBatch(lambda batch, batch_id: LateLedger(batch.sparkSession, work).add(batch, batch_id))
     .option("checkpointLocation", f"{work}/checkpoints/late").trigger(availableNow=True)
     .start().awaitTermination())
    return (LateLedger(spark, work).entries.rows()
            .where("dropped_hour < coalesce(kept_hour, timestamp'9999-12-31')")
            .select("field", "key", "item", F.col("dropped_hour").alias("batch_hour")))
