"""Answers of the batch routes from stored reports, as they stood at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.functions.time import hour_floor, hour_label, hours_before
from meetpulse.operators.joins import broadcast_if_small

#: Hours of data that each report looks back on.
REPORT_HOURS = {"country_data": 6, "country_groups_data": 3, "state_topics_data": 6}


def last_run_before(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """The requests with the greatest ``run_id`` that had started by ``requested_at``.

    Both sides are laid along the hours: an hour carries the greatest run of all earlier
    hours and a list of its own runs. A request then needs its hour alone, not a range of runs.
    """
    asked = requests.withColumn("hour", hour_floor("requested_at"))
    own = (runs.withColumn("hour", hour_floor("started_at")).groupBy("hour")
           .agg(F.max("run_id").alias("greatest"),
                F.collect_list(F.struct("started_at", "run_id")).alias("own")))
    # One row for each hour that has a request or a run.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = asked.select("hour").distinct().join(own, "hour", "full").select(
        "hour", "own", F.max("greatest").over(earlier).alias("before"))
    within = F.array_max(F.filter("own", lambda run: run.started_at <= F.col("requested_at")).run_id)
    return (asked.join(broadcast_if_small(hours), "hour")
            .withColumn("run_id", F.greatest("before", within)).drop("hour", "own", "before"))


def report_answers(requests: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """What each request on a batch route got: the range's labels and the report's entries.

    ``runs`` has ``run_id, started_at, as_of`` and ``history`` the report rows of each run. A
    missing country is an entry of the country counts, but not of the other two reports.
    """
    report = F.regexp_extract("route", "^/batch/([a-z_]+)/$", 1)
    asked = requests.withColumn("report", report).where(F.col("report").isin(list(REPORT_HOURS)))
    entries = (history.where("key is not null or report = 'country_data'").groupBy("run_id", "report")
               .agg(F.array_sort(F.collect_list(F.struct("key", "topic", "count", "group_names")))
                    .alias("statistics")))
    start = F.lit(None).cast("timestamp")
    for name, hours in REPORT_HOURS.items():
        start = F.when(F.col("report") == name, hours_before(F.col("as_of"), hours)).otherwise(start)
    answered = (last_run_before(asked, runs)
                .join(broadcast_if_small(runs.select("run_id", "as_of")), "run_id", "left")
                .join(entries, ["run_id", "report"], "left"))
    return answered.select(
        "request_id", "route", "run_id", hour_label(start).alias("time_start"),
        hour_label("as_of").alias("time_end"),
        F.coalesce("statistics", F.array().cast(entries.schema["statistics"].dataType))
        .alias("statistics"))
