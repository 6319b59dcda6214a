"""Loading the hourly fact table from newly arrived messages only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.time import hour_floor
from meetpulse.operators.decode import decode_records
from meetpulse.operators.facts import facts_from_records
from meetpulse.plans.common import table
from meetpulse.session import ensure_utc, new_work_dir
from meetpulse.sources.messages import read_arrivals
from meetpulse.sources.paths import table_path
from meetpulse.sources.tables import LoadedFacts

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("arrived_by", T.TimestampType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("rows_added", T.LongType()), T.StructField("rows_total", T.LongType())])

#: Runs that share one pass over the topic, and one log entry.
LOADED_RUNS = 168


def _arrival_hours(runs: DataFrame) -> DataFrame:
    """Each hour in which messages of a run arrive; ``after`` is null for the very first run."""
    step = F.make_dt_interval(hours=F.lit(1))
    first = F.coalesce(hour_floor("after"), hour_floor("upto"))
    return runs.select("run_id", "after", "upto", F.explode(
        F.sequence(first, hour_floor("upto"), step)).alias("arrival_hour"))


def load_arrivals(spark: SparkSession, store: LoadedFacts, runs: list, topic: str,
                  fmt: str = "parquet", options: dict | None = None) -> None:
    """Add what arrived for each of some runs to the fact table.

    ``runs`` are ``(run_id, after, upto)`` in epoch microseconds, each from where the one
    before ended. ``after`` is null if the first run takes everything up to its start.
    """
    after, upto = runs[0][1], runs[-1][2]
    spans = spark.createDataFrame(runs, "run_id bigint, after bigint, upto bigint").select(
        "run_id", *(F.timestamp_micros(c).alias(c) for c in ("after", "upto")))
    # Messages from before the first run's span count for its first hour.
    earliest = hour_floor(F.timestamp_micros(F.lit(runs[0][2] if after is None else after)))
    records = decode_records(read_arrivals(spark, topic, after, upto, fmt, options)).where(
        "rsvp_time is not null").withColumn(
        "arrival_hour", F.greatest(hour_floor("kafka_ts"), earliest))
    taken = records.join(F.broadcast(_arrival_hours(spans)), "arrival_hour").where(
        (F.col("kafka_ts") <= F.col("upto"))
        & (F.col("after").isNull() | (F.col("kafka_ts") > F.col("after"))))
    load = store.write(facts_from_records(taken, "run_id"))

    hour = F.timestamp_seconds(F.unix_seconds(F.col("date").cast("timestamp"))
                               + F.col("hour") * 3600)
    added = (store.written(load).groupBy("run_id", hour.alias("hour_start"))
             .agg(F.count("*").alias("rows_added")))
    earlier = store.log().groupBy("hour_start").agg(F.sum("rows_added").alias("stored"))
    so_far = F.sum("rows_added").over(Window.partitionBy("hour_start").orderBy("run_id"))
    entries = (added.join(earlier, "hour_start", "left")
               .withColumn("rows_total", so_far + F.coalesce("stored", F.lit(0))))
    # A run that added nothing is logged too, without an hour.
    store.commit(spans.select("run_id", F.col("upto").alias("arrived_by"))
                 .join(entries, "run_id", "left"), load)


def incremental_hourly_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_runs: int | None = None, topic: str | None = None,
                            fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Add to the fact table, run by run, the messages that arrived since the run before.

    A late RSVP is added to the hour it belongs to, and nothing stored is read or written
    again. Returns the rows that each run added to each hour, and the hour's rows after it.
    Called again with the same ``work_dir`` it goes on after the last logged run. With
    ``fmt="kafka"``, ``topic`` names a Kafka topic and ``options`` its connection.
    """
    ensure_utc(spark)
    store = LoadedFacts(spark, work_dir or new_work_dir(spark, "incremental_hourly_load"), LOG_SCHEMA)
    last = store.log().agg(F.max("run_id").alias("run_id"), F.unix_micros(F.max("arrived_by")).alias("upto")).head()
    # The log of runs is a schedule: one short row for each start of the job.
    pending = table(spark, tables_dir, "refresh_runs").select(
        "run_id", F.unix_micros("started_at").alias("started_at"))
    if last.run_id is not None:
        pending = pending.where(F.col("run_id") > last.run_id)
    spans, after = [], last.upto
    for run in pending.orderBy("run_id").limit(max_runs or 1 << 30).toLocalIterator():
        # A run that started before an earlier one finds nothing new.
        upto = run.started_at if after is None else max(after, run.started_at)
        spans.append((run.run_id, after, upto))
        after = upto
    for first in range(0, len(spans), LOADED_RUNS):
        load_arrivals(spark, store, spans[first:first + LOADED_RUNS],
                      topic or table_path(tables_dir, "rsvp_messages"), fmt, options)
    return (store.log().where("hour_start is not null")
            .select("run_id", "hour_start", "rows_added", "rows_total"))
