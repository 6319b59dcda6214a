"""From the feed to stored views by way of the published result topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.plans.streams import RESULT_TOPICS, stream_result_topics
from meetpulse.plans.views import fold_results
from meetpulse.session import new_work_dir
from meetpulse.streaming.view_store import ViewStore


def stream_published(spark: SparkSession, work: str, kafka_options: dict | None = None) -> DataFrame:
    """The result topics that ``stream_result_topics`` published, as one stream of messages.

    They are read from the folders under ``work``, or from Kafka if options are given. A
    topic that was never published is an error. Messages in folders carry no time of their
    own, so they count as arriving when they are read.
    """
    no_id = F.lit(None).cast("bigint").alias("msg_id")
    if kafka_options:
        return (spark.readStream.format("kafka").option("subscribe", ",".join(RESULT_TOPICS))
                .option("startingOffsets", "earliest").options(**kafka_options).load()
                .select(no_id, "topic", F.col("timestamp").alias("kafka_ts"),
                        F.col("value").cast("string").alias("value")))
    return reduce(DataFrame.unionByName, (
        spark.readStream.text(f"{work}/topics/{topic}").select(
            no_id, F.lit(topic).alias("topic"), F.current_timestamp().alias("kafka_ts"), "value")
        for topic in RESULT_TOPICS))


def view_items(stores: dict[str, ViewStore]) -> DataFrame:
    """Every item of the stored views as ``field, key, item, copies``."""
    def items(view: str, field: str, key: str, item: str | None, copies=F.lit(1)) -> DataFrame:
        rows = stores[view].rows()
        if item and field != "group_events":  # a null marks a key without items
            rows = rows.where(F.col(item).isNotNull())
        value = F.col(item) if item else F.lit(None)
        return (rows.groupBy(F.lit(field).alias("field"), F.col(key).cast("string").alias("key"),
                             value.cast("string").alias("item"))
                .agg(F.sum(copies).cast("bigint").alias("copies")))

    return reduce(DataFrame.unionByName, [
        items("countries", "countries", "country", None),
        items("country_cities", "cities", "country", "city"),
        items("events", "events", "id", None),
        items("city_groups", "group_ids", "city", "group_id"),
        items("city_groups", "group_names", "city", "group_name"),
        items("group_cards", "group_events", "group_id", "event_id", F.col("n"))])


def fold_published_topics(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Publish the five result topics from the feed and fold them into the stored views.

    Called again with the same ``work_dir`` it goes on where it stopped.
    """
    work = work_dir or new_work_dir(spark, "fold_published_topics")
    stream_result_topics(spark, tables_dir, work)
    return view_items(fold_results(spark, stream_published(spark, work), work))
