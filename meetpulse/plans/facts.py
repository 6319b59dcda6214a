"""Jobs over the hourly fact table: filters, the three reports, their envelopes,
backfills, approximations and data-quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meetpulse.functions.time import hour_floor, hour_label, hours_before
from meetpulse.operators import approx, backfill, envelopes, facts as fact_ops, reports
from meetpulse.plans.common import AS_OF, facts, states, table
from meetpulse.sources.paths import table_path
from meetpulse.sources.tables import scan_table

RANGE_BEG = "2025-02-10 12:00:00"
RANGE_END = "2025-02-10 18:00:00"
#: Report hours of the backfills: every hour that the landed fact table covers.
SPAN_START, SPAN_END = "2025-02-03 01:00:00", "2025-02-17 00:00:00"


def scan_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table read back with its explicit schema."""
    facts(spark, tables_dir)  # sets the session conventions
    return scan_table(spark, table_path(tables_dir, "rsvp_facts"))


def filter_time_range(spark: SparkSession, tables_dir: str, beg: str | datetime = RANGE_BEG,
                      end: str | datetime = RANGE_END) -> DataFrame:
    """Fact rows with ``beg <= time <= end`` (both bounds inclusive), unchanged."""
    return fact_ops.filter_time_range(facts(spark, tables_dir), beg, end)


def filter_country(spark: SparkSession, tables_dir: str, country: str = "us") -> DataFrame:
    """Fact rows whose country equals ``country`` exactly (case and spaces count)."""
    return fact_ops.filter_country(facts(spark, tables_dir), country)


def enrich_state_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state code sent with US fact rows, with its full name (null if unknown)."""
    return fact_ops.enrich_state_name(facts(spark, tables_dir), states(spark, tables_dir))


def rsvps_by_country(spark: SparkSession, tables_dir: str,
                     as_of: str | datetime = AS_OF) -> DataFrame:
    """RSVP rows per country over the six hours up to ``as_of`` (both ends inclusive)."""
    return reports.rsvps_by_country(facts(spark, tables_dir), as_of)


def groups_by_state(spark: SparkSession, tables_dir: str,
                    as_of: str | datetime = AS_OF) -> DataFrame:
    """Distinct active group names per US state over the three hours up to ``as_of``."""
    return reports.groups_by_state(facts(spark, tables_dir), states(spark, tables_dir), as_of)


def topic_frequencies(spark: SparkSession, tables_dir: str,
                      as_of: str | datetime = AS_OF) -> DataFrame:
    """Occurrences of every topic per country over the six hours up to ``as_of``."""
    return reports.topic_frequencies(facts(spark, tables_dir), as_of)


def top_topic_by_country(spark: SparkSession, tables_dir: str,
                         as_of: str | datetime = AS_OF) -> DataFrame:
    """Each country's most frequent topic over the six hours up to ``as_of``."""
    return reports.top_topic_by_country(facts(spark, tables_dir), as_of)


def top_topic_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent topic per country over the whole fact table."""
    counts = reports.topic_counts(facts(spark, tables_dir))
    return reports.top_per_key(counts, ["country"]).select("country", "topic", "count")


def unknown_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality: US fact rows per raw state code that names no known state."""
    return reports.unknown_state_codes(facts(spark, tables_dir), states(spark, tables_dir))


def fact_hour_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored hour: rows, distinct rows and the extra copies loaded twice."""
    return reports.fact_hour_duplicates(facts(spark, tables_dir))


def report_countries(spark: SparkSession, tables_dir: str,
                     as_of: str | datetime = AS_OF) -> DataFrame:
    """The served envelope of the per-country counts, with ``HH:00`` range labels."""
    return envelopes.wrap_country_counts(rsvps_by_country(spark, tables_dir, as_of), as_of)


def report_state_groups(spark: SparkSession, tables_dir: str,
                        as_of: str | datetime = AS_OF) -> DataFrame:
    """The served envelope of the state report: one ``{state: [names]}`` entry each."""
    return envelopes.wrap_state_groups(groups_by_state(spark, tables_dir, as_of), as_of)


def report_top_topics(spark: SparkSession, tables_dir: str,
                      as_of: str | datetime = AS_OF) -> DataFrame:
    """The served envelope of the top topics: one ``{country: {topic: count}}`` each."""
    return envelopes.wrap_top_topics(top_topic_by_country(spark, tables_dir, as_of), as_of)


def country_counts_every_hour(spark: SparkSession, tables_dir: str,
                              start: str | datetime = SPAN_START,
                              end: str | datetime = SPAN_END) -> DataFrame:
    """The six-hour per-country counts as of every whole hour of the span."""
    return backfill.country_counts_every_hour(facts(spark, tables_dir), 6, start, end)


def state_groups_every_hour(spark: SparkSession, tables_dir: str,
                            start: str | datetime = SPAN_START,
                            end: str | datetime = SPAN_END) -> DataFrame:
    """The three-hour groups-per-state report as of every whole hour of the span."""
    return backfill.state_groups_every_hour(facts(spark, tables_dir), states(spark, tables_dir), 3, start, end)


def top_topics_every_hour(spark: SparkSession, tables_dir: str,
                          start: str | datetime = SPAN_START,
                          end: str | datetime = SPAN_END) -> DataFrame:
    """Each country's six-hour top topic as of every whole hour of the span."""
    return backfill.top_topics_every_hour(facts(spark, tables_dir), 6, start, end)


def approx_groups_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active groups per US state over the whole fact table."""
    return approx.approx_groups_by_state(facts(spark, tables_dir), states(spark, tables_dir))


def approx_topic_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the topics making up at least 2% of its topic mentions."""
    return approx.topic_heavy_hitters(facts(spark, tables_dir))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "refresh_runs")


def trailing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch run: the whole-hour end of its lookback and the 6- and 3-hour starts."""
    end = hour_floor("started_at")
    return _runs(spark, tables_dir).select(
        "run_id", end.alias("range_end"), hours_before(end, 6).alias("beg_6h"),
        hours_before(end, 3).alias("beg_3h"))


def hour_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch run: the ``HH:00`` labels of its six-hour report range."""
    end = hour_floor("started_at")
    return _runs(spark, tables_dir).select(
        "run_id", hour_label(hours_before(end, 6)).alias("time_start"),
        hour_label(end).alias("time_end"))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each job returns, with the default parameters. Tests compare
# the jobs with these.

FACT_COLUMNS_SQL = ("group_country, group_name, group_state, topic_name, month, day, hour, "
                    "timezone('UTC', time) AS time")

FILTER_TIME_RANGE_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM rsvp_facts
WHERE time BETWEEN TIMESTAMPTZ '2025-02-10 12:00:00+00' AND TIMESTAMPTZ '2025-02-10 18:00:00+00'
"""

FILTER_COUNTRY_SQL = f"SELECT {FACT_COLUMNS_SQL} FROM rsvp_facts WHERE group_country = 'us'"

ENRICH_STATE_NAME_SQL = """
SELECT f.group_state, s.name AS state_name
FROM (SELECT DISTINCT group_state FROM rsvp_facts WHERE group_country = 'us') f
LEFT JOIN state_codes s ON upper(f.group_state) = s.code
"""

RSVPS_BY_COUNTRY_SQL = """
SELECT group_country AS country, count(*) AS count FROM rsvp_facts
WHERE time BETWEEN TIMESTAMPTZ '2025-02-10 12:00:00+00' AND TIMESTAMPTZ '2025-02-10 18:00:00+00'
GROUP BY group_country
"""

GROUPS_BY_STATE_SQL = """
SELECT s.name AS state,
       coalesce(list_sort(list(DISTINCT f.group_name) FILTER (WHERE f.group_name IS NOT NULL)),
                []::VARCHAR[]) AS group_names
FROM rsvp_facts f LEFT JOIN state_codes s ON upper(f.group_state) = s.code
WHERE f.group_country = 'us'
  AND f.time BETWEEN TIMESTAMPTZ '2025-02-10 15:00:00+00' AND TIMESTAMPTZ '2025-02-10 18:00:00+00'
GROUP BY s.name
"""

TOPIC_FREQUENCIES_SQL = """
SELECT country, topic, count(*) AS count FROM (
  SELECT group_country AS country, unnest(topic_name) AS topic FROM rsvp_facts
  WHERE time BETWEEN TIMESTAMPTZ '2025-02-10 12:00:00+00' AND TIMESTAMPTZ '2025-02-10 18:00:00+00')
WHERE topic IS NOT NULL GROUP BY country, topic
"""

TOP_TOPIC_BY_COUNTRY_SQL = f"""
SELECT country, topic, count FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY count DESC, topic) AS rn
  FROM ({TOPIC_FREQUENCIES_SQL})) WHERE rn = 1
"""

TOP_TOPIC_OVERALL_SQL = """
SELECT country, topic, count FROM (
  SELECT country, topic, count(*) AS count,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, topic) AS rn
  FROM (SELECT group_country AS country, unnest(topic_name) AS topic FROM rsvp_facts)
  WHERE topic IS NOT NULL GROUP BY country, topic) WHERE rn = 1
"""

UNKNOWN_STATE_CODES_SQL = """
SELECT group_state, count(*) AS rows FROM rsvp_facts f
WHERE group_country = 'us'
  AND NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.code = upper(f.group_state))
GROUP BY group_state
"""

FACT_HOUR_DUPLICATES_SQL = """
SELECT month, day, hour, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS extra_copies
FROM (SELECT group_country, group_name, group_state, topic_name, month, day, hour, time,
             count(*) AS n
      FROM rsvp_facts GROUP BY ALL)
GROUP BY month, day, hour
"""

_HOURS_SQL = """
SELECT unnest(generate_series(TIMESTAMP '2025-02-03 01:00:00',
                              TIMESTAMP '2025-02-17 00:00:00', INTERVAL 1 HOUR)) AS hour_end
"""

COUNTRY_COUNTS_EVERY_HOUR_SQL = f"""
SELECT h.hour_end, f.group_country AS country, count(*) AS count
FROM ({_HOURS_SQL}) h JOIN rsvp_facts f
  ON timezone('UTC', f.time) BETWEEN h.hour_end - INTERVAL 6 HOUR AND h.hour_end
GROUP BY h.hour_end, f.group_country
"""

STATE_GROUPS_EVERY_HOUR_SQL = f"""
SELECT h.hour_end, s.name AS state,
       coalesce(list_sort(list(DISTINCT f.group_name) FILTER (WHERE f.group_name IS NOT NULL)),
                []::VARCHAR[]) AS group_names
FROM ({_HOURS_SQL}) h JOIN rsvp_facts f
  ON timezone('UTC', f.time) BETWEEN h.hour_end - INTERVAL 3 HOUR AND h.hour_end
LEFT JOIN state_codes s ON upper(f.group_state) = s.code
WHERE f.group_country = 'us'
GROUP BY h.hour_end, s.name
"""

TOP_TOPICS_EVERY_HOUR_SQL = f"""
SELECT hour_end, country, topic, count FROM (
  SELECT hour_end, country, topic, count(*) AS count,
         row_number() OVER (PARTITION BY hour_end, country ORDER BY count(*) DESC, topic) AS rn
  FROM (SELECT h.hour_end, f.group_country AS country, unnest(f.topic_name) AS topic
        FROM ({_HOURS_SQL}) h JOIN rsvp_facts f
          ON timezone('UTC', f.time) BETWEEN h.hour_end - INTERVAL 6 HOUR AND h.hour_end)
  WHERE topic IS NOT NULL GROUP BY hour_end, country, topic) WHERE rn = 1
"""

TRAILING_HOURS_SQL = """
SELECT run_id, date_trunc('hour', timezone('UTC', started_at)) AS range_end,
       date_trunc('hour', timezone('UTC', started_at)) - INTERVAL 6 HOUR AS beg_6h,
       date_trunc('hour', timezone('UTC', started_at)) - INTERVAL 3 HOUR AS beg_3h
FROM refresh_runs
"""

HOUR_LABELS_SQL = """
SELECT run_id,
       strftime(date_trunc('hour', timezone('UTC', started_at)) - INTERVAL 6 HOUR, '%H:00')
         AS time_start,
       strftime(date_trunc('hour', timezone('UTC', started_at)), '%H:00') AS time_end
FROM refresh_runs
"""

SCAN_FACT_TABLE_SQL = f"SELECT {FACT_COLUMNS_SQL} FROM rsvp_facts"
