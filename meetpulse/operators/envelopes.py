"""The served envelope of each report: ``{time_start, time_end, statistics}``.

Labels always name the range that was queried (``HH:00`` of the range start
and end). An empty report is an envelope with an empty ``statistics`` list.
A report has one entry per country or state, so the list is small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetpulse.functions.time import hour_label, hours_before
from meetpulse.session import ts_literal


def _labels(as_of: str | datetime, hours: int) -> list:
    end = ts_literal(as_of)
    return [hour_label(hours_before(end, hours)).alias("time_start"),
            hour_label(end).alias("time_end")]


def wrap_country_counts(report: DataFrame, as_of: str | datetime, hours: int = 6) -> DataFrame:
    """Entries ``{country, count}``, null country first, then ascending."""
    stats = F.sort_array(F.collect_list(F.struct("country", "count")))
    return report.agg(stats.alias("statistics")).select(*_labels(as_of, hours), "statistics")


def wrap_state_groups(report: DataFrame, as_of: str | datetime, hours: int = 3) -> DataFrame:
    """Entries ``{state: [group names]}``, ascending by state; the null state is left out."""
    entries = F.sort_array(F.collect_list(F.struct("state", "group_names")))
    stats = F.transform(entries, lambda e: F.create_map(e["state"], e["group_names"]))
    return (report.where(F.col("state").isNotNull()).agg(stats.alias("statistics"))
            .select(*_labels(as_of, hours), "statistics"))


def wrap_top_topics(report: DataFrame, as_of: str | datetime, hours: int = 6) -> DataFrame:
    """Entries ``{country: {topic: count}}``, ascending by country; null country left out."""
    entries = F.sort_array(F.collect_list(F.struct("country", "topic", "count")))
    stats = F.transform(entries, lambda e: F.create_map(
        e["country"], F.create_map(e["topic"], e["count"])))
    return (report.where(F.col("country").isNotNull()).agg(stats.alias("statistics"))
            .select(*_labels(as_of, hours), "statistics"))
