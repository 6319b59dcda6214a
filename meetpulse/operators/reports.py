"""The three hourly reports and the aggregates they are built from.

* RSVPs per country over the trailing six hours.
* Distinct active groups per US state over the trailing three hours.
* Each country's most frequent topic over the trailing six hours.

Each report is a function ``(facts, as_of, ...) -> DataFrame`` with both range
bounds inclusive, so the refresh job can treat them alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.operators.facts import filter_country, trailing_range, with_state_name
from meetpulse.operators.joins import broadcast_if_small

COUNTRY_HOURS = 6
STATE_HOURS = 3
TOPIC_HOURS = 6


def count_by_country(facts: DataFrame) -> DataFrame:
    """Rows per country; a null country is its own group."""
    return facts.groupBy(F.col("group_country").alias("country")).agg(
        F.count(F.lit(1)).alias("count"))


def group_names_by_state(us_facts: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct non-null group names per full state name, sorted by code point.

    Unknown and null codes fall under the null state.
    """
    named = with_state_name(us_facts.select("group_state", "group_name"), states)
    return named.groupBy("state").agg(
        F.sort_array(F.collect_set("group_name")).alias("group_names"))


def topic_counts(facts: DataFrame) -> DataFrame:
    """Occurrences of every topic per country. Repeats in one row count again."""
    return (facts.select(F.col("group_country").alias("country"),
                         F.explode("topic_name").alias("topic"))
            .where(F.col("topic").isNotNull())
            .groupBy("country", "topic").agg(F.count(F.lit(1)).alias("count")))


def top_per_key(counts: DataFrame, keys: list[str], value: str = "topic",
                weight: str = "count") -> DataFrame:
    """The value with the greatest weight per key; a tie goes to the smallest value.

    Planned as a per-key top-1 window (``WindowGroupLimit``), which runs on
    the already aggregated counts rather than on raw rows.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(weight).desc(), F.col(value).asc())
    return (counts.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def rsvps_by_country(facts: DataFrame, as_of: str | datetime,
                     hours: int = COUNTRY_HOURS) -> DataFrame:
    return count_by_country(trailing_range(facts, as_of, hours))


def groups_by_state(facts: DataFrame, states: DataFrame, as_of: str | datetime,
                    hours: int = STATE_HOURS) -> DataFrame:
    return group_names_by_state(filter_country(trailing_range(facts, as_of, hours)), states)


def topic_frequencies(facts: DataFrame, as_of: str | datetime,
                      hours: int = TOPIC_HOURS) -> DataFrame:
    return topic_counts(trailing_range(facts, as_of, hours))


def top_topic_by_country(facts: DataFrame, as_of: str | datetime,
                         hours: int = TOPIC_HOURS) -> DataFrame:
    return top_per_key(topic_frequencies(facts, as_of, hours), ["country"]).select(
        "country", "topic", "count")


def unknown_state_codes(facts: DataFrame, states: DataFrame) -> DataFrame:
    """US rows whose state code is null or names no known state, per raw code."""
    codes = states.select(F.col("code").alias("_code"))
    us = filter_country(facts).select("group_state")
    unknown = us.join(broadcast_if_small(codes), F.upper(F.col("group_state")) == F.col("_code"),
                      "left_anti")
    return unknown.groupBy("group_state").agg(F.count(F.lit(1)).alias("rows"))


def fact_hour_duplicates(facts: DataFrame) -> DataFrame:
    """Per (month, day, hour): rows, distinct rows and the extra copies among them.

    Distinct rows are counted with one shuffle: identical rows are first
    collapsed with their multiplicity, then summed per hour.
    """
    cols = ["group_country", "group_name", "group_state", "topic_name", "month", "day",
            "hour", "time"]
    per_row = facts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("month", "day", "hour")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows")))
