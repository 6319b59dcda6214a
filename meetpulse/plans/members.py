"""Jobs about members: how many are active, whether they come back, what to mail them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.time import epoch_ms_to_time
from meetpulse.operators import activity
from meetpulse.operators.suggestions import suggested_events
from meetpulse.plans.common import latest_states, records, table
from meetpulse.session import new_work_dir, ts_literal
from meetpulse.sources.layout import for_partitioned_write

SUMMARY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("members", T.BinaryType()), T.StructField("date", T.DateType())])


def _activity(spark: SparkSession, tables_dir: str, of_group: str) -> DataFrame:
    """Who answered for which group or country and when, in the archive and the feed."""
    archive = table(spark, tables_dir, "rsvps").select(
        "member.member_id", f"group.{of_group}", epoch_ms_to_time("mtime").alias("rsvp_time"))
    return archive.unionByName(
        records(spark, tables_dir).select("member_id", of_group, "rsvp_time"))


def add_member_summaries(activity_rows: DataFrame, path: str) -> None:
    """Add hourly summaries of some RSVPs to a stored table, by date.

    An hour may get several summaries; they merge when read, and RSVPs added twice count once.
    """
    rows = activity.hourly_members(activity_rows).withColumn("date", F.to_date("hour"))
    for_partitioned_write(rows, "date").write.mode("append").partitionBy("date").parquet(path)


def member_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored ``country, hour, members``; ``date`` prunes a time range."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def active_members_by_day(spark: SparkSession, tables_dir: str,
                          summaries: str | None = None) -> DataFrame:
    """Distinct members active on each day, in 7 and in 28 days to it, for each country.

    RSVPs are read once into a small summary for each country and hour, and all answers
    come from those. ``activity.members_between`` answers any other time range from them.
    """
    path = summaries or f"{new_work_dir(spark, 'active_members_by_day')}/summaries"
    add_member_summaries(_activity(spark, tables_dir, "group_country"), path)
    return activity.members_by_day(member_summaries(spark, path))


def group_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the members who first answered a group in one week, how many came back in later ones."""
    return activity.retention(_activity(spark, tables_dir, "group_id"))


def member_digest(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-17 00:00:00",
                  days: int = 7, most: int = 5) -> DataFrame:
    """For each member, the best attended coming events in their groups still to be answered."""
    states = latest_states(spark, tables_dir, member_id="member.member_id", group_id="group.group_id",
                           event_id="event.event_id", event_time_ms="event.time", response="response")
    beg = F.unix_millis(ts_literal(as_of))
    return suggested_events(states, beg, beg + days * 86_400_000, most)
