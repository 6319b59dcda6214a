"""What an event-time watermark drops, when the stream arrives in hourly micro-batches.

Micro-batch ``b`` holds the messages that arrived in one UTC hour. The
watermark in force at its start is the greatest event time of all earlier
batches minus the delay (none before the first batch, or while no event time
has been seen). A record is dropped as late when its window has already
closed: ``window_end <= watermark``.

The work takes two passes - the watermarks need the maxima of all earlier
batches before any record can be judged - over a narrow projection of the
records (id, event time, arrival hour) that is computed once. The per-batch
maxima form one row per arrival hour, so the running maximum over them is a
small single-partition window whose size grows with the time span, not with
the data; the records then pick up their batch's watermark through a
broadcast join on the batch hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.functions.time import WINDOW, hour_floor
from meetpulse.operators.joins import broadcast_if_small

DELAY_HOURS = 10


def arrivals(records: DataFrame) -> DataFrame:
    """The narrow projection both passes read: id, event time and arrival hour."""
    return records.select("msg_id", "event_time", hour_floor("kafka_ts").alias("batch_hour"))


def batch_watermarks(timed: DataFrame, messages: DataFrame,
                     delay_hours: int = DELAY_HOURS) -> DataFrame:
    """Per arrival-hour batch (every hour with a message): the watermark at its start."""
    batches = messages.select(hour_floor("kafka_ts").alias("batch_hour")).distinct()
    maxima = timed.groupBy("batch_hour").agg(F.max("event_time").alias("_max"))
    earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    return (batches.join(maxima, "batch_hour", "left")
            .withColumn("watermark", F.max("_max").over(earlier)
                        - F.make_dt_interval(hours=F.lit(delay_hours)))
            .drop("_max"))


def late_records(timed: DataFrame, marks: DataFrame, *keep: str) -> DataFrame:
    """Records with an event time, flagged ``dropped`` when their window had closed.

    ``keep`` names further columns of the records to return.
    """
    w = F.window("event_time", WINDOW)
    return (timed.where(F.col("event_time").isNotNull())
            .select("msg_id", "event_time", w.alias("w"), "batch_hour", *keep)
            .join(broadcast_if_small(marks), "batch_hour")
            .withColumn("dropped", F.coalesce(F.col("w.end") <= F.col("watermark"), F.lit(False)))
            .select("msg_id", "event_time", F.col("w.start").alias("window_start"),
                    "batch_hour", "watermark", "dropped", *keep))


def named_entries(records: DataFrame, *keep: str) -> DataFrame:
    """``field, key, item`` of each view entry that a record names, beside ``keep`` columns."""
    entry = lambda field, key, item: F.struct(
        F.lit(field).alias("field"), F.col(key).cast("string").alias("key"),
        F.col(item).cast("string").alias("item"))
    return records.select(*keep, F.inline(F.array(
        entry("cities", "group_country", "group_city"), entry("group_ids", "group_city", "group_id"),
        entry("group_names", "group_city", "group_name"),
        entry("group_events", "group_id", "event_id")))).where("key is not null and item is not null")


def first_named(entries: DataFrame) -> DataFrame:
    """The first batches in which a kept and in which a dropped record names each entry.

    The fold of two results is the result of all their rows, so it also merges stored ones.
    """
    return entries.groupBy("field", "key", "item").agg(
        F.min("kept_hour").alias("kept_hour"), F.min("dropped_hour").alias("dropped_hour"))


def dropped_per_batch(timed: DataFrame, marks: DataFrame) -> DataFrame:
    """Per batch: the watermark in force, its records with an event time, and drops."""
    counts = (late_records(timed, marks).groupBy("batch_hour")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(F.col("dropped").cast("bigint")).alias("dropped")))
    return (marks.join(counts, "batch_hour", "left")
            .select("batch_hour", "watermark",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped")))
