"""Hourly load, report refresh and the replay of the hourly loop."""

import datetime as dt
import tempfile

import pytest

from meetpulse.plans import archive, facts, hourly
from meetpulse.plans.common import states
from meetpulse.sources.tables import scan_facts
from tests import feed_oracle
from tests.compare import assert_same_rows, duck
from tests.conftest import tables


def _fact(r):
    t = feed_oracle.seconds(r["mtime"])
    return {"group_country": r["group_country"], "group_name": r["group_name"],
            "group_state": r["group_state"], "topic_name": r["topic_names"],
            "month": t.month, "day": t.day, "hour": t.hour, "time": t}


@pytest.fixture(scope="module")
def recs():
    return feed_oracle.records(tables("sf0.01"))


def test_hourly_ingest_is_idempotent(spark, recs):
    d = tables("sf0.01")
    path = tempfile.mkdtemp(prefix="meetpulse-facts-") + "/facts"
    beg, mid, end = (dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 6, 7),
                     dt.datetime(2025, 3, 7))
    hourly.hourly_ingest(spark, d, beg, mid, fact_table=path)
    hourly.hourly_ingest(spark, d, dt.datetime(2025, 3, 6), end, fact_table=path)
    got = hourly.hourly_ingest(spark, d, beg, mid, fact_table=path).collect()
    expected = [_fact(r) for r in recs if r["mtime"] is not None
                and beg <= feed_oracle.seconds(r["mtime"]) < end]
    assert_same_rows(got, expected)


def test_hourly_ingest_clears_emptied_hours(spark, tmp_path):
    """A reload finds nothing any more in one of two hours."""
    d, work = tables("sf0.01"), str(tmp_path)
    beg, end = dt.datetime(2025, 3, 5, 10), dt.datetime(2025, 3, 5, 13)
    first = hourly.hourly_ingest(spark, d, beg, end, fact_table=f"{work}/facts").collect()
    kept = spark.read.parquet(f"{d}/rsvp_messages.parquet").where(
        "value is null or not contains(cast(value as string), '\"mtime\":17411')")
    kept.write.parquet(f"{work}/fewer/rsvp_messages.parquet")
    loaded = hourly.hourly_ingest(spark, f"{work}/fewer", beg, dt.datetime(2025, 3, 5, 12),
                                  fact_table=f"{work}/facts").collect()
    assert {r.hour for r in first} == {10, 11, 12} and {r.hour for r in loaded} == {12}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_ingest_default_range(spark, scale):
    recs = feed_oracle.records(tables(scale))
    got = hourly.hourly_ingest(spark, tables(scale)).collect()
    lo, hi = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 17)
    expected = [_fact(r) for r in recs if r["mtime"] is not None
                and lo <= feed_oracle.seconds(r["mtime"]) < hi]
    assert_same_rows(got, expected)


def _report_expectation(d, as_of_sql_rows=None):
    rows = []
    for r in duck(d, facts.RSVPS_BY_COUNTRY_SQL):
        rows.append({"report": "country_data", "key": r["country"], "topic": None,
                     "count": r["count"], "group_names": None})
    for r in duck(d, facts.GROUPS_BY_STATE_SQL):
        rows.append({"report": "country_groups_data", "key": r["state"], "topic": None,
                     "count": None, "group_names": r["group_names"]})
    for r in duck(d, facts.TOP_TOPIC_BY_COUNTRY_SQL):
        rows.append({"report": "state_topics_data", "key": r["country"], "topic": r["topic"],
                     "count": r["count"], "group_names": None})
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_report_refresh(spark, scale):
    d = tables(scale)
    out = tempfile.mkdtemp(prefix="meetpulse-reports-")
    hourly.batch_report_refresh(spark, d, out_dir=out)
    got = hourly.batch_report_refresh(spark, d, out_dir=out).collect()
    assert_same_rows(got, _report_expectation(d))


def test_report_refresh_prunes_partitions(spark):
    d = tables("sf0.01")
    store = tempfile.mkdtemp(prefix="meetpulse-facts-") + "/facts"
    from meetpulse.sources.tables import append_facts
    append_facts(facts.scan_fact_table(spark, d), store)
    out = tempfile.mkdtemp(prefix="meetpulse-reports-")
    got = hourly.batch_report_refresh(spark, d, fact_table=store, out_dir=out).collect()
    assert_same_rows(got, _report_expectation(d))
    from meetpulse.operators.facts import trailing_range
    plan = trailing_range(scan_facts(spark, store), "2025-02-10 18:00:00", 6)._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_append_table(spark):
    d = tables("sf0.01")
    sql = f"SELECT * FROM rsvp_facts UNION ALL ({archive.PROJECT_NESTED_SQL})"
    assert_same_rows(hourly.append_table(spark, d).collect(), duck(d, sql))


def test_overwrite_table(spark):
    d = tables("sf0.01")
    path = tempfile.mkdtemp(prefix="meetpulse-report-") + "/country_data"
    hourly.overwrite_table(spark, d, report_table=path)
    got = hourly.overwrite_table(spark, d, report_table=path).collect()
    assert_same_rows(got, duck(d, facts.RSVPS_BY_COUNTRY_SQL))
    assert_same_rows(hourly.overwrite_table(spark, d).collect(),
                     duck(d, facts.RSVPS_BY_COUNTRY_SQL))


def _cycle_expectation(d, recs):
    runs = duck(d, "SELECT run_id, started_at FROM refresh_runs ORDER BY run_id")
    out, prev = [], None
    for r in runs:
        started = r["started_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        end = started.replace(minute=0, second=0, microsecond=0)
        start = prev if prev is not None else end - dt.timedelta(hours=1)
        n = sum(1 for x in recs if x["mtime"] is not None and x["kafka_ts"] <= started
                and start <= feed_oracle.seconds(x["mtime"]) < end)
        out.append({"run_id": r["run_id"], "load_start": start, "load_end": end,
                    "rows_loaded": n})
        prev = end
    return out


def test_batch_refresh_cycle_resumes(spark, recs):
    d = tables("sf0.01")
    expected = _cycle_expectation(d, recs)
    work = tempfile.mkdtemp(prefix="meetpulse-cycle-")
    first = hourly.batch_refresh_cycle(spark, d, work_dir=work, max_runs=120).collect()
    assert len(first) == 120
    got = hourly.batch_refresh_cycle(spark, d, work_dir=work).collect()
    assert_same_rows(got, expected)
    # A further call finds nothing new and changes nothing.
    assert_same_rows(hourly.batch_refresh_cycle(spark, d, work_dir=work).collect(), expected)
    # The stored reports are those of the last run over the facts loaded so far.
    last_end = max(e["load_end"] for e in expected)
    stored = hourly.read_reports(spark, f"{work}/reports").collect()
    ref = tempfile.mkdtemp(prefix="meetpulse-ref-")
    hourly.refresh_reports(scan_facts(spark, f"{work}/facts"), states(spark, d),
                           last_end, ref)
    assert_same_rows(stored, hourly.read_reports(spark, ref).collect())


def test_missed_late_arrivals(spark, recs):
    d = tables("sf0.01")
    runs = duck(d, "SELECT run_id, started_at FROM refresh_runs ORDER BY run_id")
    expected, prev = [], None
    for r in runs:
        started = r["started_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        end = started.replace(minute=0, second=0, microsecond=0)
        start = prev if prev is not None else end - dt.timedelta(hours=1)
        late = [x for x in recs if x["mtime"] is not None and x["kafka_ts"] > started
                and start <= feed_oracle.seconds(x["mtime"]) < end]
        if late:
            expected.append({"run_id": r["run_id"], "load_start": start, "load_end": end,
                             "missed": len(late), "max_delay_s": round(max(
                                 (x["kafka_ts"] - started).total_seconds() for x in late), 6)})
        prev = end
    assert_same_rows(hourly.missed_late_arrivals(spark, d).collect(), expected)


def test_scan_empty_table(spark):
    from meetpulse.schema import FACT_SCHEMA
    from meetpulse.sources.tables import create_empty_facts, scan_table
    path = tempfile.mkdtemp(prefix="meetpulse-empty-") + "/facts"
    create_empty_facts(spark, path)
    df = scan_table(spark, path)
    assert df.count() == 0 and df.schema == FACT_SCHEMA


def test_batch_refresh_cycle_odd(spark):
    d = tables("odd")
    got = hourly.batch_refresh_cycle(spark, d).collect()
    assert_same_rows(got, _cycle_expectation(d, feed_oracle.records(d)))


def test_arrival_bound_is_pushed_and_keeps_rows(spark, recs):
    d = tables("sf0.01")
    beg, end = dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 11)
    got = hourly.hourly_ingest(spark, d, beg, end, arrival_slack_hours=1).collect()
    expected = [_fact(r) for r in recs if r["mtime"] is not None
                and beg <= feed_oracle.seconds(r["mtime"]) < end]
    assert_same_rows(got, expected)
    from meetpulse.plans.common import messages
    from pyspark.sql import functions as F
    plan = messages(spark, d).where(F.col("kafka_ts") >= F.lit(beg))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThanOrEqual(kafka_ts" in plan
