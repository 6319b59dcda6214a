"""The rolling archive: one row for every state of an RSVP, however often it runs."""

import json
import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.operators.decode import decode_archive
from meetpulse.plans.archive import roll_rsvp_archive
from meetpulse.schema import FEED_SCHEMA
from meetpulse.sources.keyed import KeyedTable
from tests import feed_oracle
from tests.compare import duck
from tests.conftest import tables
from tests.test_decode import _messages


def single(value):
    return None if value is None else struct.unpack("f", struct.pack("f", value))[0]


def expected(tables_dir):
    rows = {}
    for r in duck(tables_dir, 'SELECT *, "group".group_id AS gid FROM rsvps'):
        venue = r["venue"] or {}
        rows[r["rsvp_id"], r["mtime"]] = (
            r["visibility"], r["response"], r["guests"], venue.get("venue_id"), venue.get("lon"),
            venue.get("lat"), (r["member"] or {}).get("member_id"), (r["event"] or {}).get("event_id"),
            r["gid"])
    for msg_id, *_, value in sorted(feed_oracle.load_messages(tables_dir)):
        sent = feed_oracle.parse(value)
        if sent is None:
            continue
        r, venue = feed_oracle.record(msg_id, sent), sent.get("venue") or {}
        if r["rsvp_id"] is not None and r["mtime"] is not None:
            rows.setdefault((r["rsvp_id"], r["mtime"]), (
                sent.get("visibility"), r["response"], r["guests"], venue.get("venue_id"),
                single(venue.get("lon")), single(venue.get("lat")), r["member_id"], r["event_id"],
                r["group_id"]))
    return {(*key, *rest) for key, rest in rows.items()}


def test_a_second_run_adds_nothing(spark, tmp_path):
    d, path = tables("sf0.01"), str(tmp_path / "archive")
    for _ in range(2):
        found = [tuple(r) for r in roll_rsvp_archive(spark, d, path).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(d)


def test_only_touched_buckets_are_read(spark, tmp_path):
    """Two states of one made-up RSVP: the second is added beside the first."""
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    table = KeyedTable(spark, str(tmp_path / "t"), FEED_SCHEMA, ["rsvp_id", "mtime"])
    payload = lambda mtime, answer: bytearray(json.dumps(
        {"rsvp_id": 5, "mtime": mtime, "response": answer, "venue": {"lon": "east", "venue_id": 3},
         "event": {"event_id": "17", "event_url": 4}, "member": None,
         "group": {"group_topics": [{"urlkey": 1, "topic_name": "A"}], "group_id": 2}}).encode())
    for sent in ([payload(1, "yes"), payload(1, "no")], [payload(1, "late"), payload(2, "no")]):
        rows = decode_archive(_messages(spark, sent))
        table.add_absent(rows, rows["msg_id"])
    found = sorted((r.asDict(True) for r in table.rows().collect()), key=lambda r: r["mtime"])
    assert [(r["mtime"], r["response"]) for r in found] == [(1, "yes"), (2, "no")]
    assert len({r["bucket"] for r in found}) == 1
    assert found[0]["venue"] == {"venue_name": None, "lon": None, "lat": None, "venue_id": 3}
    assert found[0]["event"] == {"event_name": None, "event_id": "17", "time": None, "event_url": None}
    assert found[0]["member"] is None
    assert found[0]["group"]["group_topics"] == [{"urlkey": None, "topic_name": "A"}]


def test_rows_are_written_once(spark, tmp_path):
    """New rows go to the table alone, without a copy of the batch in another folder."""
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("id", "version", "value")])
    table = KeyedTable(spark, str(tmp_path / "t"), schema, ["id", "version"])
    for start in (0, 50):
        rows = spark.range(start, start + 100).selectExpr("id", "id % 3 AS version", f"{start} AS value")
        table.add_absent(rows.unionByName(rows.withColumn("value", F.lit(-1))), -F.col("value"))
    found = {r["id"]: r["value"] for r in table.rows().collect()}
    assert found == {i: 0 if i < 100 else 50 for i in range(150)}
    assert not list((tmp_path / "checkpoints").rglob("part-*"))
