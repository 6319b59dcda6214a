"""Jobs over the typed RSVP archive (nested records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.functions.text import card_json, topic_names
from meetpulse.functions.time import epoch_ms_to_time
from meetpulse.operators.decode import decode_archive
from meetpulse.operators.facts import project_nested
from meetpulse.plans.common import messages, table
from meetpulse.schema import FEED_SCHEMA
from meetpulse.session import ensure_utc, new_work_dir
from meetpulse.sources.keyed import KeyedTable


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "rsvps")


def project_nested_rsvps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per archived RSVP row, repeats included."""
    return project_nested(_archive(spark, tables_dir))


def topic_names_of_rsvps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group's topic names of each RSVP, as a string array."""
    # Rows sharing (rsvp_id, mtime) are identical copies of one landing, and so are their names.
    return _archive(spark, tables_dir).select(
        "rsvp_id", "mtime", topic_names(F.col("group.group_topics")).alias("topic_names")).distinct()


def encode_event_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RSVP's event card as one JSON object, null fields left out."""
    card = card_json(
        F.col("event.event_id").alias("event_id"),
        F.col("event.event_name").alias("event_name"),
        epoch_ms_to_time(F.col("event.time")).alias("time"),
        topic_names(F.col("group.group_topics")).alias("topics"),
        F.col("group.group_name").alias("group_name"),
        F.col("group.group_city").alias("group_city"),
        F.col("group.group_country").alias("group_country"),
    )
    return _archive(spark, tables_dir).select("rsvp_id", "mtime", card.alias("card")).distinct()


def roll_rsvp_archive(spark: SparkSession, tables_dir: str,
                      archive: str | None = None) -> DataFrame:
    """Add to the stored archive every state of an RSVP that it doesn't have yet.

    The archive keeps all payload fields in their nested form. A new one is first filled
    from the landed archive. Of several messages with the same state the first counts, and a
    second run adds nothing. Returns the main fields of every stored state.
    """
    ensure_utc(spark)
    stored = KeyedTable(spark, archive or f"{new_work_dir(spark, 'roll_rsvp_archive')}/rsvps",
                        FEED_SCHEMA, ["rsvp_id", "mtime"])
    keyed = "rsvp_id is not null and mtime is not null"
    stored.add_absent(_archive(spark, tables_dir).where(keyed), F.lit(0))
    stored.add_absent(decode_archive(messages(spark, tables_dir)).where(keyed), F.col("msg_id"))
    return stored.rows().select(
        "rsvp_id", "mtime", "visibility", "response", "guests", "venue.venue_id",
        F.col("venue.lon").alias("venue_lon"), F.col("venue.lat").alias("venue_lat"),
        "member.member_id", "event.event_id", "group.group_id")


# Reference SQL (DuckDB dialect) stating what each job returns.

PROJECT_NESTED_SQL = """
SELECT "group".group_country AS group_country, "group".group_name AS group_name,
       "group".group_state AS group_state,
       CASE WHEN "group".group_topics IS NULL THEN NULL
            ELSE list_transform("group".group_topics, lambda t: t.topic_name) END AS topic_name,
       month(timezone('UTC', to_timestamp(floor(mtime / 1000)))) AS month,
       day(timezone('UTC', to_timestamp(floor(mtime / 1000)))) AS day,
       hour(timezone('UTC', to_timestamp(floor(mtime / 1000)))) AS hour,
       timezone('UTC', to_timestamp(floor(mtime / 1000))) AS time
FROM rsvps
"""

TOPIC_NAMES_SQL = """
SELECT DISTINCT rsvp_id, mtime,
       CASE WHEN "group".group_topics IS NULL THEN NULL
            ELSE list_transform("group".group_topics, lambda t: t.topic_name) END AS topic_names
FROM rsvps
"""
