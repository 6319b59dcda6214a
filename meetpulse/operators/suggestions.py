"""Events to suggest to members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def suggested_events(states: DataFrame, beg_ms: Column, end_ms: Column, most: int = 5) -> DataFrame:
    """The best attended events of each member's groups that the member hasn't answered.

    ``states`` are the latest RSVP states with ``member_id, group_id, event_id,
    event_time_ms, response``; events count if they start in ``[beg_ms, end_ms)``.

    A member who answered n coming events misses at most n of a group's best ones, so the
    first ``most + n`` of each group are enough, however many events and members it has.
    """
    known = states.where("event_id is not null")
    coming = (known.groupBy("event_id").agg(
        F.count_if(F.col("response") == "yes").alias("going"),
        F.max((F.col("event_time_ms") >= beg_ms) & (F.col("event_time_ms") < end_ms)).alias("coming"))
        .where("coming").select("event_id", "going"))
    best_first = [F.desc("going"), F.col("event_id")]
    of_group = Window.partitionBy("group_id").orderBy(*best_first)
    ranked = (known.where("group_id is not null").select("group_id", "event_id").distinct()
              .join(coming, "event_id").withColumn("place", F.row_number().over(of_group)))
    answered = (known.where("member_id is not null").select("member_id", "event_id").distinct()
                .join(coming.select("event_id"), "event_id"))
    enough = answered.groupBy("member_id").agg(F.count("*").alias("answered"))
    offered = ranked.groupBy("group_id").agg(F.max("place").alias("events"))
    asked = (states.where("member_id is not null and group_id is not null")
             .select("member_id", "group_id").distinct()
             .join(enough, "member_id", "left").join(offered, "group_id")
             .select("member_id", "group_id", F.explode(F.sequence(F.lit(1), F.least(
                 "events", most + F.coalesce("answered", F.lit(0))).cast("int"))).alias("place")))
    found = (asked.join(ranked, ["group_id", "place"]).select("member_id", "event_id", "going").distinct()
             .join(answered, ["member_id", "event_id"], "left_anti"))
    of_member = Window.partitionBy("member_id").orderBy(*best_first)
    return (found.withColumn("rank", F.row_number().over(of_member)).where(F.col("rank") <= most)
            .select("member_id", "rank", "event_id", "going"))
