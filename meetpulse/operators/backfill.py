"""Backfills: a trailing-hours report for every whole hour of a span, in one job.

Running the report once per hour would scan the facts once per hour. Instead
each fact row is first aggregated into its hour bucket, and each bucket is
then fanned out to the (at most ``hours + 1``) report hours whose inclusive
range ``[H - hours, H]`` holds it:

* a row inside hour ``[h, h + 1)`` but not on ``h`` itself belongs to
  ``H = h + 1 .. h + hours``;
* a row exactly on ``h`` also belongs to ``H = h``.

The fan-out happens after aggregation, so its cost depends on the number of
(hour, key) buckets, not on the number of rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetpulse.functions.time import hour_floor
from meetpulse.operators.facts import filter_country, with_state_name
from meetpulse.operators.reports import top_per_key
from meetpulse.session import ts_literal

def _bucketed(facts: DataFrame) -> DataFrame:
    h = hour_floor("time")
    return facts.where(F.col("time").isNotNull()).withColumn("_bucket", h).withColumn(
        "_on_hour", (F.col("time") == h).cast("int"))


def _fan_out(buckets: DataFrame, hours: int, start: Column, end: Column,
             inclusive_end: bool = True) -> DataFrame:
    """Each bucket once per report hour it belongs to, as ``hour_end``.

    With ``inclusive_end=False`` the ranges are ``[H - hours, H)``, so a row on
    the hour belongs to the next ``hours`` report hours only.
    """
    first = F.lit(1) - F.col("_on_hour") if inclusive_end else F.lit(1)
    offsets = F.sequence(first, F.lit(hours))
    fanned = buckets.withColumn("_k", F.explode(offsets)).withColumn(
        "hour_end", F.col("_bucket") + F.make_dt_interval(hours=F.col("_k")))
    return fanned.where(F.col("hour_end").between(start, end)).drop("_k", "_bucket", "_on_hour")


def _span(start, end) -> tuple[Column, Column]:
    as_col = lambda v: v if isinstance(v, Column) else ts_literal(v)
    return as_col(start), as_col(end)


def _prune_span(facts: DataFrame, start: Column, end: Column, hours: int) -> DataFrame:
    """Only rows that some report hour of the span can use."""
    return facts.where(F.col("time").between(start - F.make_dt_interval(hours=F.lit(hours)), end))


def country_counts_every_hour(facts: DataFrame, hours: int,
                              start: str | datetime | Column,
                              end: str | datetime | Column,
                              inclusive_end: bool = True) -> DataFrame:
    s, e = _span(start, end)
    buckets = (_bucketed(_prune_span(facts, s, e, hours))
               .groupBy(F.col("group_country").alias("country"), "_bucket", "_on_hour")
               .agg(F.count(F.lit(1)).alias("_n")))
    return (_fan_out(buckets, hours, s, e, inclusive_end).groupBy("hour_end", "country")
            .agg(F.sum("_n").alias("count")))


def state_groups_every_hour(facts: DataFrame, states: DataFrame, hours: int,
                            start: str | datetime | Column,
                            end: str | datetime | Column,
                            inclusive_end: bool = True) -> DataFrame:
    s, e = _span(start, end)
    us = filter_country(_prune_span(facts, s, e, hours)).select("group_state", "group_name",
                                                                "time")
    named = with_state_name(us, states)
    buckets = _bucketed(named).select("state", "group_name", "_bucket", "_on_hour").distinct()
    return (_fan_out(buckets, hours, s, e, inclusive_end).groupBy("hour_end", "state")
            .agg(F.sort_array(F.collect_set("group_name")).alias("group_names")))


def top_topics_every_hour(facts: DataFrame, hours: int,
                          start: str | datetime | Column,
                          end: str | datetime | Column,
                          inclusive_end: bool = True) -> DataFrame:
    s, e = _span(start, end)
    buckets = (_bucketed(_prune_span(facts, s, e, hours))
               .select(F.col("group_country").alias("country"), "_bucket", "_on_hour",
                       F.explode("topic_name").alias("topic"))
               .where(F.col("topic").isNotNull())
               .groupBy("country", "topic", "_bucket", "_on_hour")
               .agg(F.count(F.lit(1)).alias("_n")))
    counts = (_fan_out(buckets, hours, s, e, inclusive_end).groupBy("hour_end", "country", "topic")
              .agg(F.sum("_n").alias("count")))
    return top_per_key(counts, ["hour_end", "country"]).select("hour_end", "country", "topic",
                                                                "count")
