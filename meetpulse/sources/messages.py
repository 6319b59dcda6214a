"""Message topics: bounded and unbounded reads, from Kafka or from landed files.

A landed topic holds the columns a Kafka source delivers (``kafka_partition``,
``kafka_offset``, ``kafka_ts``, ``key``, ``value``) plus ``msg_id``, the
landing sequence number. The Kafka path maps the connector's columns onto the
same names, so everything downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.text import payload_text
from meetpulse.schema import MESSAGE_SCHEMA
from meetpulse.sources.paths import is_file

MESSAGE_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "kafka_ts", "value"]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        # Kafka has no landing sequence; partition and offset identify a message.
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key"),
        F.col("value"),
    )


def spread(df: DataFrame, tasks: int | None) -> DataFrame:
    """Deal messages out to so many tasks, or leave them in their input splits.

    Worth its shuffle for a topic landed as a single file, which one task would
    otherwise decode.
    """
    return df.repartition(tasks, F.col("msg_id")) if tasks else df


def read_messages(spark: SparkSession, location: str, fmt: str = "parquet",
                  options: dict | None = None, tasks: int | None = None) -> DataFrame:
    """Bounded read of a whole topic from the earliest position.

    ``fmt="kafka"`` takes ``location`` as the topic name and ``options`` as
    connector options (``kafka.bootstrap.servers`` and so on).
    """
    options = dict(options or {})
    if fmt == "kafka":
        df = spark.read.format("kafka").option("subscribe", location).options(**options).load()
        return _from_kafka(df)
    df = spark.read.schema(MESSAGE_SCHEMA).options(**options).format(fmt).load(location)
    return spread(df, tasks)


def arrival_options(after: int | None, upto: int) -> dict[str, str]:
    """Kafka read positions for a range of arrival times, in whole milliseconds around it."""
    bounds = {"endingTimestamp": str(upto // 1000 + 1)}
    return bounds if after is None else bounds | {"startingTimestamp": str(after // 1000)}


def read_arrivals(spark: SparkSession, location: str, after: int | None, upto: int,
                  fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Messages that arrived after one time (null: ever) and no later than another.

    Times are epoch microseconds. The bounds reach the scan of a landed topic, and Kafka
    seeks the positions that belong to them.
    """
    if fmt == "kafka":
        options = {**(options or {}), **arrival_options(after, upto)}
    found = read_messages(spark, location, fmt, options)
    found = found.where(F.col("kafka_ts") <= F.timestamp_micros(F.lit(upto)))
    return found if after is None else found.where(
        F.col("kafka_ts") > F.timestamp_micros(F.lit(after)))


def stream_messages(spark: SparkSession, location: str, fmt: str = "parquet",
                    options: dict | None = None, max_files_per_trigger: int | None = None,
                    tasks: int | None = None) -> DataFrame:
    """Unbounded read of a topic from the earliest position.

    Read positions live in the checkpoint of whichever query consumes the
    stream, so a restarted query resumes where it stopped. A landed topic may
    be one file or a folder that new files are added to.
    """
    options = dict(options or {})
    if fmt == "kafka":
        df = (spark.readStream.format("kafka").option("subscribe", location)
              .option("startingOffsets", "earliest").options(**options).load())
        return _from_kafka(df)
    return spread(stream_landed(spark, location, MESSAGE_SCHEMA, fmt, options,
                                max_files_per_trigger), tasks)


def stream_landed(spark: SparkSession, location: str, schema: T.StructType,
                  fmt: str = "parquet", options: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table (one file, or a folder that files are added to) as a stream."""
    reader = spark.readStream.schema(schema).options(**(options or {})).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, location):
        folder, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(location)


def as_text(messages: DataFrame) -> DataFrame:
    """The message columns with the payload as UTF-8 text."""
    return messages.select("msg_id", "kafka_partition", "kafka_offset", "kafka_ts",
                           payload_text("value").alias("value"))
