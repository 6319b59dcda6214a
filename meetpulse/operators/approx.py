"""Approximate aggregates: distinct counts by sketch, and topic heavy hitters.

Distinct counts use the mergeable HLL sketch aggregate, so partial sketches
are built map-side and only fixed-size sketches cross the network, whatever
the group size. At small cardinalities the sketch keeps exact coupon lists,
so counts up to a few hundred come out exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.operators.facts import filter_country, with_state_name

# log2 of the HLL register count: 4096 registers, about 1.6% relative error.
HLL_LG_K = 12
MIN_SHARE = 0.02


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_groups_by_state(facts: DataFrame, states: DataFrame) -> DataFrame:
    us = filter_country(facts).select("group_state", "group_name")
    return (with_state_name(us, states).groupBy("state")
            .agg(approx_distinct("group_name").alias("est_groups")))


def approx_distinct_by_country(records: DataFrame, col: str, out: str) -> DataFrame:
    return (records.groupBy(F.col("group_country").alias("country"))
            .agg(approx_distinct(col).alias(out)))


def topic_heavy_hitters(facts: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Per country, the topics whose share of all its topic mentions is at least ``min_share``.

    The (country, topic) key space is small and the counts are combined
    map-side, so the shares are computed from partial counts rather than by
    sampling rows; they are exact, which is within any allowed error.
    """
    counts = (facts.select(F.col("group_country").alias("country"),
                           F.explode("topic_name").alias("topic"))
              .where(F.col("topic").isNotNull())
              .groupBy("country", "topic").agg(F.count(F.lit(1)).alias("_n")))
    total = F.sum("_n").over(Window.partitionBy("country"))
    return (counts.select("country", "topic", (F.col("_n") / total).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))
