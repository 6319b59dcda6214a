"""Jobs started again on the same work folder resume from their checkpoints."""

import os
import tempfile

import duckdb

from meetpulse.plans import streams, views
from tests import feed_oracle
from tests.compare import assert_same_rows
from tests.conftest import tables


def _land_parts(src_dir: str, table: str, parts: int, out: str, which: range) -> None:
    """Copy arrival-ordered slices ``which`` of a landed table into ``out``."""
    os.makedirs(f"{out}/{table}.parquet", exist_ok=True)
    for i in which:
        duckdb.sql(f"COPY (SELECT * EXCLUDE (part) FROM (SELECT *, ntile({parts}) OVER "
                   f"(ORDER BY kafka_ts, msg_id) AS part "
                   f"FROM read_parquet('{src_dir}/{table}.parquet')) WHERE part = {i + 1}) "
                   f"TO '{out}/{table}.parquet/part-{i}.parquet' (FORMAT PARQUET)")


def test_stream_messages_resumes_with_new_files(spark):
    src = tables("sf0.01")
    landed = tempfile.mkdtemp(prefix="meetpulse-landed-")
    work = tempfile.mkdtemp(prefix="meetpulse-work-")
    _land_parts(src, "rsvp_messages", 4, landed, range(0, 2))
    first = streams.stream_messages_job(spark, landed, work_dir=work).count()
    _land_parts(src, "rsvp_messages", 4, landed, range(2, 4))
    got = streams.stream_messages_job(spark, landed, work_dir=work).collect()
    expected = [{"msg_id": m, "kafka_partition": p, "kafka_offset": o, "kafka_ts": ts,
                 "value": None if v is None else v.decode("utf-8", errors="replace")}
                for m, p, o, ts, v in feed_oracle.load_messages(src)]
    assert 0 < first < len(got)
    assert_same_rows(got, expected)


def test_stream_countries_never_repeat_across_restarts(spark):
    src = tables("sf0.01")
    landed = tempfile.mkdtemp(prefix="meetpulse-landed-")
    work = tempfile.mkdtemp(prefix="meetpulse-work-")
    _land_parts(src, "rsvp_messages", 3, landed, range(0, 1))
    streams.stream_countries(spark, landed, work_dir=work).collect()
    _land_parts(src, "rsvp_messages", 3, landed, range(1, 3))
    got = [r.country for r in streams.stream_countries(spark, landed, work_dir=work).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {r["group_country"] for r in feed_oracle.records(src)}


def test_read_result_stream_resumes(spark):
    src = tables("sf0.01")
    landed = tempfile.mkdtemp(prefix="meetpulse-landed-")
    work = tempfile.mkdtemp(prefix="meetpulse-work-")
    _land_parts(src, "result_messages", 2, landed, range(0, 1))
    first = views.read_result_stream(spark, landed, work_dir=work).count()
    _land_parts(src, "result_messages", 2, landed, range(1, 2))
    got = views.read_result_stream(spark, landed, work_dir=work)
    assert 0 < first < got.count()
    assert_same_rows(got.select("msg_id").collect(),
                     views.read_result_stream(spark, src).select("msg_id").collect())


def test_views_resume_and_match_one_pass(spark):
    src = tables("sf0.01")
    landed = tempfile.mkdtemp(prefix="meetpulse-landed-")
    work = tempfile.mkdtemp(prefix="meetpulse-work-")
    _land_parts(src, "result_messages", 3, landed, range(0, 2))
    views.views_from_results(spark, landed, work_dir=work).collect()
    _land_parts(src, "result_messages", 3, landed, range(2, 3))
    got = views.views_from_results(spark, landed, work_dir=work).collect()
    assert_same_rows(got, views.views_from_results(spark, src).collect())
