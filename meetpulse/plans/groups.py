"""Jobs about groups and their members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.operators.related import most_related
from meetpulse.plans.common import records, table


def related_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five groups that share the most members with each group, to suggest on its page.

    Whoever sent an RSVP for a group belongs to it, in the archive or the feed.
    """
    archive = table(spark, tables_dir, "rsvps").select(
        F.col("member.member_id").alias("member_id"), F.col("group.group_id").alias("group_id"))
    return most_related(archive.unionByName(
        records(spark, tables_dir).select("member_id", "group_id")))
