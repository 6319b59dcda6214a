"""Reading the landed tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.operators.decode import decode_records
from meetpulse.session import ensure_utc
from meetpulse.sources.messages import read_messages
from meetpulse.sources.paths import table_path

AS_OF = "2025-02-10 18:00:00"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_messages(spark, table_path(tables_dir, "rsvp_messages"))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded feed records of the landed message topic."""
    return decode_records(messages(spark, tables_dir))


def latest_states(spark: SparkSession, tables_dir: str, **fields: str) -> DataFrame:
    """The latest state of every RSVP in the archive and the feed together.

    ``fields`` names the record columns to keep and where the archive has them. The
    greatest ``mtime`` wins; on a tie the feed does, and within the feed the message
    landed last.
    """
    keyed = "rsvp_id is not null and mtime is not null"
    archive = table(spark, tables_dir, "rsvps").where(keyed).select("rsvp_id", F.struct(
        "mtime", F.lit(False).alias("from_feed"), F.lit(None).cast("bigint").alias("msg_id"),
        *(F.col(path).alias(name) for name, path in fields.items())).alias("latest"))
    feed = records(spark, tables_dir).where(keyed).select("rsvp_id", F.struct(
        "mtime", F.lit(True).alias("from_feed"), "msg_id", *fields).alias("latest"))
    return (archive.unionByName(feed).groupBy("rsvp_id").agg(F.max("latest").alias("latest"))
            .select("rsvp_id", *(f"latest.{name}" for name in fields)))


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "rsvp_facts")


def states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "state_codes")
