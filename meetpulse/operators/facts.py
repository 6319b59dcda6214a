"""Fact rows: building them from RSVPs, and the filters and lookups applied to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetpulse.functions.text import topic_names
from meetpulse.operators.joins import broadcast_if_small
from meetpulse.functions.time import calendar_parts, epoch_ms_to_time, hours_before
from meetpulse.schema import FACT_COLUMNS
from meetpulse.session import ts_literal


def project_nested(rsvps: DataFrame) -> DataFrame:
    """One fact row per typed RSVP (nested columns, as in the archive)."""
    time = epoch_ms_to_time(F.col("mtime"))
    return rsvps.select(
        F.col("group.group_country").alias("group_country"),
        F.col("group.group_name").alias("group_name"),
        F.col("group.group_state").alias("group_state"),
        topic_names(F.col("group.group_topics")).alias("topic_name"),
        *calendar_parts(time),
        time.alias("time"),
    )


def facts_from_records(records: DataFrame, *keep: str) -> DataFrame:
    """One fact row per decoded feed record (flat columns, see ``decode_records``)."""
    return records.select(
        "group_country", "group_name", "group_state",
        F.col("topic_names").alias("topic_name"),
        *calendar_parts("rsvp_time"),
        F.col("rsvp_time").alias("time"), *keep,
    )


def filter_time_range(facts: DataFrame, beg: str | datetime | Column,
                      end: str | datetime | Column, time_col: str = "time") -> DataFrame:
    """Rows with ``beg <= time <= end``; both bounds inclusive, null times drop out."""
    beg = beg if isinstance(beg, Column) else ts_literal(beg)
    end = end if isinstance(end, Column) else ts_literal(end)
    return facts.where(F.col(time_col).between(beg, end))


def trailing_range(facts: DataFrame, as_of: str | datetime, hours: int) -> DataFrame:
    """Rows of the ``hours`` before ``as_of``, both bounds inclusive.

    On a fact table stored by date and hour, the extra predicates on them let the
    scan skip every partition outside the range.
    """
    end = ts_literal(as_of)
    beg = hours_before(end, hours)
    out = filter_time_range(facts, beg, end)
    if "date" in facts.columns:
        hour = F.timestamp_seconds(F.unix_seconds(F.col("date").cast("timestamp"))
                                   + F.col("hour") * 3600)
        out = out.where(F.col("date").between(F.to_date(beg), F.to_date(end))
                        & hour.between(F.date_trunc("hour", beg), end))
    return out


def filter_country(facts: DataFrame, country: str = "us") -> DataFrame:
    """Rows whose country equals ``country`` exactly (case and spaces count)."""
    return facts.where(F.col("group_country") == F.lit(country))


def with_state_name(facts: DataFrame, states: DataFrame, out: str = "state") -> DataFrame:
    """Add the full state name of the upper-cased ``group_state``.

    The state dimension is a short list of codes, so it is broadcast once its
    size is checked; an unknown or null code gets a null name and no row is lost.
    """
    dim = broadcast_if_small(states.select(F.col("code").alias("_code"), F.col("name").alias(out)))
    return (facts.join(dim, F.upper(F.col("group_state")) == F.col("_code"), "left")
            .drop("_code"))


def enrich_state_name(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Each distinct state code of US rows with its full name (null if unknown)."""
    codes = filter_country(facts).select("group_state").distinct()
    return with_state_name(codes, states, "state_name").select("group_state", "state_name")


def fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)
