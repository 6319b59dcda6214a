"""The hourly batch jobs: loading whole hours into the fact table, refreshing
the three report tables, and replaying the hourly loop over its run times."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.time import hour_floor
from meetpulse.operators import backfill, reports, served
from meetpulse.operators.decode import decode_records
from meetpulse.operators.facts import (
    facts_from_records, filter_country, project_nested, trailing_range,
)
from meetpulse.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from meetpulse.plans.common import AS_OF, facts, messages, states, table
from meetpulse.session import ensure_utc, new_work_dir, ts_literal
from meetpulse.sources.paths import exists
from meetpulse.sources.tables import (
    append_facts, overwrite_fact_hours, scan_facts, scan_table,
)
from meetpulse.sources.tables import overwrite_table as replace_table
from meetpulse.schema import FACT_COLUMNS

INGEST_BEG = "2025-03-03 00:00:00"
INGEST_END = "2025-03-17 00:00:00"

REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("group_names", T.ArrayType(T.StringType())),
])
REPORTS = ["country_data", "country_groups_data", "state_topics_data"]


def load_hours(records: DataFrame, beg: str | datetime, end: str | datetime) -> DataFrame:
    """Fact rows of the records with ``beg <= rsvp_time < end`` (half-open, so a
    boundary second is loaded by exactly one range)."""
    b, e = ts_literal(beg), ts_literal(end)
    return facts_from_records(records.where((F.col("rsvp_time") >= b) & (F.col("rsvp_time") < e)))


def hourly_ingest(spark: SparkSession, tables_dir: str, beg: str | datetime = INGEST_BEG,
                  end: str | datetime = INGEST_END, fact_table: str | None = None,
                  arrival_slack_hours: int | None = None) -> DataFrame:
    """Load the whole hours ``[beg, end)`` of decoded feed RSVPs into the fact table.

    Exactly the loaded hours are replaced, also those that are empty now, so running again
    for the same or overlapping hours stores each hour once. Returns the stored table.

    By default the whole topic is scanned. Where messages are known never to
    arrive more than ``arrival_slack_hours`` before their RSVP time, that bound
    is pushed into the scan (``kafka_ts >= beg - slack``), so an hourly load
    reads only recent arrivals instead of the whole topic.
    """
    path = fact_table or f"{new_work_dir(spark, 'hourly_ingest')}/facts"
    msgs = messages(spark, tables_dir)
    if arrival_slack_hours is not None:
        msgs = msgs.where(F.col("kafka_ts") >= ts_literal(beg)
                          - F.make_dt_interval(hours=F.lit(arrival_slack_hours)))
    overwrite_fact_hours(load_hours(decode_records(msgs), beg, end), path,
                         ts_literal(beg), ts_literal(end))
    return scan_facts(spark, path).select(*FACT_COLUMNS)


def _report_rows(country: DataFrame, state: DataFrame, topic: DataFrame,
                 extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The three reports in one shape: report, key, topic, count, group_names."""
    null_s, null_l, null_a = (F.lit(None).cast("string"), F.lit(None).cast("bigint"),
                              F.lit(None).cast("array<string>"))
    return {
        "country_data": country.select(*extra, F.lit("country_data").alias("report"),
                                       F.col("country").alias("key"), null_s.alias("topic"),
                                       F.col("count"), null_a.alias("group_names")),
        "country_groups_data": state.select(*extra, F.lit("country_groups_data").alias("report"),
                                            F.col("state").alias("key"), null_s.alias("topic"),
                                            null_l.alias("count"), F.col("group_names")),
        "state_topics_data": topic.select(*extra, F.lit("state_topics_data").alias("report"),
                                          F.col("country").alias("key"), F.col("topic"),
                                          F.col("count"), null_a.alias("group_names")),
    }


def refresh_reports(fact_rows: DataFrame, state_codes: DataFrame, as_of: str | datetime,
                    out_dir: str) -> None:
    """Recompute the three reports as of ``as_of`` and replace their tables in full.

    The six-hour slice is read once and kept for the three reports (the
    three-hour one is a sub-range of it).
    """
    slice6 = trailing_range(fact_rows, as_of, 6).select(*FACT_COLUMNS).persist()
    try:
        rows = _report_rows(
            reports.count_by_country(slice6),
            reports.group_names_by_state(filter_country(trailing_range(slice6, as_of, 3)),
                                         state_codes),
            reports.top_per_key(reports.topic_counts(slice6), ["country"]))
        for name, df in rows.items():
            replace_table(df, f"{out_dir}/{name}")
    finally:
        slice6.unpersist()


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/{n}") for n in REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_report_refresh(spark: SparkSession, tables_dir: str, as_of: str | datetime = AS_OF,
                         fact_table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Refresh the three report tables as of ``as_of`` and return their rows.

    With ``fact_table`` (a stored, partitioned fact table) only the date
    partitions of the lookback are scanned; otherwise the landed fact table
    is read with the range pushed down to the Parquet scan.
    """
    ensure_utc(spark)
    rows = scan_facts(spark, fact_table) if fact_table else facts(spark, tables_dir)
    out = out_dir or f"{new_work_dir(spark, 'batch_report_refresh')}/reports"
    refresh_reports(rows, states(spark, tables_dir), as_of, out)
    return read_reports(spark, out)


def append_table(spark: SparkSession, tables_dir: str, fact_table: str | None = None) -> DataFrame:
    """Append one fact row per archived RSVP to the stored fact table.

    Without ``fact_table`` a new stored table is first filled from the landed
    fact table. Nothing already stored is changed.
    """
    path = fact_table
    if path is None:
        path = f"{new_work_dir(spark, 'append_table')}/facts"
        append_facts(facts(spark, tables_dir), path)
    append_facts(project_nested(table(spark, tables_dir, "rsvps")), path)
    return scan_table(spark, path)


def overwrite_table(spark: SparkSession, tables_dir: str, as_of: str | datetime = AS_OF,
                    report_table: str | None = None) -> DataFrame:
    """Replace a stored report table with the per-country counts as of ``as_of``.

    Without ``report_table`` a new table is made that first holds the report
    of the day before, so the replacement is visible.
    """
    path = report_table
    if path is None:
        path = f"{new_work_dir(spark, 'overwrite_table')}/country_data"
        end = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(as_of)
        replace_table(reports.rsvps_by_country(facts(spark, tables_dir),
                                               end - timedelta(days=1)), path)
    replace_table(reports.rsvps_by_country(facts(spark, tables_dir), as_of), path)
    return spark.read.parquet(path)


# Replaying the hourly loop.
#
# Run k ends its range at ``end_k``, the hour its start falls in, and loads
# ``[load_start_k, end_k)`` where ``load_start_k`` is the previous run's end:
# ranges are contiguous and never overlap, so every hour belongs to at most
# one run. That makes the whole replay a set computation: records join their
# run by the hour of their RSVP time (a broadcast of one row per hour of the
# run span), keep what had arrived when the run started, and are written to
# the fact table in one pass. The reports run k refreshes cover rows with
# ``end_k - L <= time < end_k`` - the fact table as built up to run k holds
# nothing later - so all runs' reports come from one fan-out of the hourly
# buckets (see ``operators.backfill``).
#
# Progress is logged per chunk of runs; a restarted replay reads the log and
# continues after the last completed run. Every write replaces exactly what
# its chunk produces (fact hours, the chunk's report history, log entries), so
# a chunk cut short and run again leaves no duplicates.

CYCLE_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("load_start", T.TimestampType()),
    T.StructField("load_end", T.TimestampType()),
    T.StructField("rows_loaded", T.LongType()),
])


def run_ranges(runs: DataFrame, prev_load_end: int | None = None) -> DataFrame:
    """Load range of each run, in run order, continuing from ``prev_load_end``
    (epoch seconds of the last completed run's end)."""
    order = Window.orderBy("run_id")
    end = hour_floor("started_at")
    first_start = (F.timestamp_seconds(F.lit(prev_load_end)) if prev_load_end is not None
                   else end - F.make_dt_interval(hours=F.lit(1)))
    # Runs are a schedule (one per hour), so this window holds one row per run.
    return (runs.select("run_id", "started_at", end.alias("load_end"))
            .withColumn("load_start", F.coalesce(F.lag("load_end").over(order), first_start)))


def run_hours(ranges: DataFrame) -> DataFrame:
    """One row per (run, whole hour of its load range)."""
    step = F.make_dt_interval(hours=F.lit(1))
    return (ranges.where(F.col("load_start") < F.col("load_end"))
            .select("run_id", "started_at", F.explode(F.sequence(
                F.col("load_start"), F.col("load_end") - step, step)).alias("hour")))


def _reports_per_run(stored: DataFrame, lo: int, hi: int, state_codes: DataFrame) -> DataFrame:
    """The three reports for every whole hour ``H`` in ``[lo, hi]`` (epoch seconds),
    each over the stored rows with ``H - L <= time < H``."""
    start, end = F.timestamp_seconds(F.lit(lo)), F.timestamp_seconds(F.lit(hi))
    rows = stored
    if "date" in rows.columns:
        rows = rows.where(F.col("date").between(
            F.to_date(start - F.make_dt_interval(hours=F.lit(6))), F.to_date(end)))
    parts = _report_rows(
        backfill.country_counts_every_hour(rows, 6, start, end, inclusive_end=False),
        backfill.state_groups_every_hour(rows, state_codes, 3, start, end, inclusive_end=False),
        backfill.top_topics_every_hour(rows, 6, start, end, inclusive_end=False),
        extra=("hour_end",))
    out = None
    for df in parts.values():
        out = df if out is None else out.unionByName(df)
    return out


#: Runs that are replayed, reported and logged together.
REPLAYED_RUNS = 168


def batch_refresh_cycle(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        max_runs: int | None = None) -> DataFrame:
    """Replay the hourly loop over the logged run times; one row per completed run.

    Each run loads its new whole hours (as seen at its start) into the fact
    table, then the three report tables are refreshed as of its end. Runs are
    replayed and logged a week at a time. Called again with the same ``work_dir`` it
    resumes after the last completed week; ``max_runs`` bounds how many runs one call
    processes.
    """
    ensure_utc(spark)
    work = work_dir or new_work_dir(spark, "batch_refresh_cycle")
    left = max_runs
    while left is None or left > 0:
        group = REPLAYED_RUNS if left is None else min(left, REPLAYED_RUNS)
        done = _replay_runs(spark, tables_dir, work, group)
        if done < group:
            break
        left = None if left is None else left - done
    return _cycle_log(spark, f"{work}/log")


def _replay_runs(spark: SparkSession, tables_dir: str, work: str, max_runs: int) -> int:
    """Replay the next runs that are not logged yet; returns their number."""
    fact_path, log_path = f"{work}/facts", f"{work}/log"
    done = spark.read.schema(CYCLE_LOG_SCHEMA).parquet(log_path) if exists(spark, log_path) \
        else None
    runs = table(spark, tables_dir, "refresh_runs").select("run_id", "started_at")
    prev_end = None
    if done is not None:
        last = done.agg(F.max("run_id").alias("run_id"),
                        F.max_by(F.unix_seconds("load_end"), "run_id").alias("end_s")).first()
        if last.run_id is not None:
            runs = runs.where(F.col("run_id") > F.lit(last.run_id))
            prev_end = last.end_s
    ranges = run_ranges(runs.orderBy("run_id").limit(max_runs), prev_end).persist()
    try:
        # One small action gives everything the driver needs about the chunk:
        # its runs, the span of report hours and the number of run hours.
        step = F.unix_seconds("load_end") - F.unix_seconds("load_start")
        info = ranges.agg(
            F.count(F.lit(1)).alias("n"), F.min("run_id").alias("first"),
            F.max("run_id").alias("last"), F.min(F.unix_seconds("load_end")).alias("lo"),
            F.max(F.unix_seconds("load_end")).alias("hi"),
            F.sum(F.greatest(step, F.lit(0)) / 3600).alias("hours")).first()
        if info.n == 0:
            return 0
        hours = run_hours(ranges)
        if info.hours <= BROADCAST_MAX_ROWS:
            hours = F.broadcast(hours)
        recs = decode_records(messages(spark, tables_dir)).withColumn(
            "hour", hour_floor("rsvp_time"))
        loaded = (recs.join(hours, "hour").where(F.col("kafka_ts") <= F.col("started_at"))
                  .persist())
        try:
            overwrite_fact_hours(facts_from_records(loaded), fact_path)
            counts = loaded.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
            log = (ranges.join(counts, "run_id", "left")
                   .select("run_id", "started_at", "load_start", "load_end",
                           F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
                           .alias("rows_loaded")))
            per_run = _reports_per_run(scan_facts(spark, fact_path), info.lo, info.hi,
                                       states(spark, tables_dir))
            by_run = ranges.select("run_id", F.col("load_end").alias("hour_end")).join(
                per_run, "hour_end").drop("hour_end")
            history = f"{work}/report_history/chunk={info.first}"
            by_run.write.mode("overwrite").parquet(history)
            current = spark.read.parquet(history).where(
                F.col("run_id") == F.lit(info.last)).drop("run_id")
            for name in REPORTS:
                replace_table(current.where(F.col("report") == name), f"{work}/reports/{name}")
            log.write.mode("overwrite").parquet(f"{log_path}/chunk={info.first}")
        finally:
            loaded.unpersist()
    finally:
        ranges.unpersist()
    return info.n


def report_history_by_run(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """The three reports as each run of the hourly loop refreshed them.

    Replays the runs that are still open under ``work_dir``, then reads the stored
    history. ``as_of`` is the end of the run's range.
    """
    work = work_dir or new_work_dir(spark, "report_history_by_run")
    log = batch_refresh_cycle(spark, tables_dir, work).select(
        "run_id", F.col("load_end").alias("as_of"))
    return (_stored_history(spark, work).join(log, "run_id")
            .select("run_id", "as_of", *REPORT_SCHEMA.fieldNames()))


def _stored_history(spark: SparkSession, work: str) -> DataFrame:
    schema = T.StructType([T.StructField("run_id", T.LongType()), *REPORT_SCHEMA.fields])
    if not exists(spark, f"{work}/report_history"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/report_history")


def batch_api_answers(spark: SparkSession, tables_dir: str,
                      work_dir: str | None = None) -> DataFrame:
    """Every logged request on the batch routes, answered as the last refresh before it would.

    The answers come from the stored history of the report tables; runs that are still
    open under ``work_dir`` are replayed first.
    """
    work = work_dir or new_work_dir(spark, "batch_api_answers")
    ends = batch_refresh_cycle(spark, tables_dir, work).select(
        "run_id", F.col("load_end").alias("as_of"))
    runs = table(spark, tables_dir, "refresh_runs").join(ends, "run_id").select(
        "run_id", "started_at", "as_of")
    return served.report_answers(table(spark, tables_dir, "api_requests"), runs,
                                 _stored_history(spark, work))


def _cycle_log(spark: SparkSession, log_path: str) -> DataFrame:
    if not exists(spark, log_path):
        return spark.createDataFrame([], CYCLE_LOG_SCHEMA).select(
            "run_id", "load_start", "load_end", "rows_loaded")
    return (spark.read.schema(CYCLE_LOG_SCHEMA).parquet(log_path)
            .select("run_id", "load_start", "load_end", "rows_loaded"))


def missed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run of the hourly loop: feed records whose hour that run loaded but
    that arrived only after the run started, so they never reach the fact table.

    Columns: run_id, load_start, load_end, missed (records), max_delay_s (the
    longest wait between the run's start and such a record's arrival).
    """
    ensure_utc(spark)
    ranges = run_ranges(table(spark, tables_dir, "refresh_runs").select("run_id", "started_at"))
    # One row per hour of the run span: broadcast once its size is checked, so
    # the records are never shuffled by hour.
    hours = broadcast_if_small(run_hours(ranges))
    recs = decode_records(messages(spark, tables_dir)).withColumn("hour", hour_floor("rsvp_time"))
    late = (recs.join(hours, "hour").where(F.col("kafka_ts") > F.col("started_at"))
            .groupBy("run_id").agg(
                F.count(F.lit(1)).alias("missed"),
                F.max(F.unix_micros("kafka_ts") - F.unix_micros("started_at")).alias("_us")))
    return (ranges.join(late, "run_id")
            .select("run_id", "load_start", "load_end", "missed",
                    (F.col("_us") / 1_000_000).alias("max_delay_s")))
