"""Who is active when: mergeable summaries by hour, and whether members come back.

An hour's members are kept as a sketch of fixed size. Sketches merge to that of all
their members together, so any time range is answered from the hours in it, and adding
the same RSVPs twice changes no count. Small counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetpulse.functions.time import hour_floor
from meetpulse.operators.approx import HLL_LG_K


def hourly_members(activity: DataFrame) -> DataFrame:
    """``country, hour, members``: one sketch of the members active in each hour.

    ``activity`` has ``member_id, group_country, rsvp_time``.
    """
    return (activity.where("member_id is not null and rsvp_time is not null")
            .groupBy(F.col("group_country").alias("country"), hour_floor("rsvp_time").alias("hour"))
            .agg(F.hll_sketch_agg("member_id", HLL_LG_K).alias("members")))


def _estimate(members: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(members)).cast("double")


def members_between(hours: DataFrame, beg: Column, end: Column) -> DataFrame:
    """``country, members``: distinct members active in the whole hours of ``[beg, end)``."""
    return (hours.where((F.col("hour") >= beg) & (F.col("hour") < end))
            .groupBy("country").agg(_estimate(F.col("members")).alias("members")))


def members_by_day(hours: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with activity, the distinct members of the last so many days to it."""
    days = (hours.groupBy("country", F.to_date("hour").alias("active_on"))
            .agg(F.hll_union_agg("members").alias("members")))
    # A day counts for itself and for the following days whose span reaches back to it.
    counted = days.select("country", "active_on", "members", F.explode(
        F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"))
    return (counted.groupBy("country", F.date_add("active_on", F.col("ago")).alias("day"))
            .agg(F.min("ago").alias("last_active"),
                 *(_estimate(F.when(F.col("ago") < n, F.col("members"))).alias(f"active_{n}d")
                   for n in spans))
            .where("last_active = 0").drop("last_active"))


def retention(activity: DataFrame) -> DataFrame:
    """Of the members who joined a group in one week, how many were active in each later week.

    ``activity`` has ``member_id, group_id, rsvp_time``. Weeks start on Monday.
    """
    weeks = (activity.where("member_id is not null and group_id is not null and rsvp_time is not null")
             .groupBy("group_id", "member_id")
             .agg(F.collect_set(F.to_date(F.date_trunc("week", "rsvp_time"))).alias("weeks"))
             .select("group_id", F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week")))
    counted = (weeks.groupBy("group_id", "first_week", F.expr(
        "cast(datediff(week, first_week) div 7 as int)").alias("weeks_later"))
        .agg(F.count("*").alias("members")))
    joined = counted.where("weeks_later = 0").select("group_id", "first_week", F.col("members").alias("joined"))
    return counted.join(joined, ["group_id", "first_week"]).select(
        "group_id", "first_week", "weeks_later", "members",
        (F.col("members") / F.col("joined")).alias("share"))
