"""Payloads that only nearly follow the feed's format. All of them are made up for the test."""

import datetime as dt

import pytest

from meetpulse.operators.decode import decode_records, publish_status
from meetpulse.operators.quarantine import quarantine_reasons
from meetpulse.operators.results import parse_iso
from tests.test_decode import _messages

GOOD = '{"rsvp_id":1,"mtime":1741000000999}'
TOPIC = '{"urlkey":"a","topic_name":"A"}'

PAYLOADS = {
    GOOD: ("published", None),
    GOOD + " ": ("published", None),
    GOOD + " xyz": ("rejected", "not_json"),
    GOOD + GOOD: ("rejected", "not_json"),
    GOOD + "," + GOOD: ("rejected", "not_json"),
    GOOD + "]x": ("rejected", "not_json"),
    GOOD + "]": ("rejected", "not_json"),
    GOOD + " ]": ("rejected", "not_json"),
    GOOD + "]]x": ("rejected", "not_json"),
    GOOD + "],[" + GOOD: ("rejected", "not_json"),
    "{'rsvp_id':1,'mtime':1}": ("rejected", "not_json"),
    '[{"a":1,"a":2}]': ("published", "not_json"),
    '{"rsvp_id":1,"mtime":5,"mtime":6}': ("published", None),
    '{"rsvp_id":1,"extra":{"mtime":1}}': ("published", "no_mtime"),
    '{"rsvp_id":1,"mtime":1,"extra":{"time":"soon"}}': ("published", None),
    '{"rsvp_id":1,"mtime":1,"event":{"time":"soon"}}': ("published", "bad_type"),
    '{"rsvp_id":1,"mtime":1,"event":{"event_id":5}}': ("published", "bad_type"),
    '{"rsvp_id":1,"mtime":1,"event":7}': ("published", "bad_type"),
    '{"rsvp_id":1,"mtime":1,"group":{"group_topics":[%s,{"topic_name":"B","x":1}]}}' % TOPIC:
        ("published", None),
    '{"rsvp_id":1,"mtime":1,"group":{"group_topics":[%s,{"topic_name":3}]}}' % TOPIC:
        ("published", "bad_type"),
}


def test_status_and_reason_of_each_payload(spark):
    rows = _messages(spark, [bytearray(p.encode()) for p in PAYLOADS])
    status = {r.msg_id: r.status for r in publish_status(rows).collect()}
    reasons = {r.msg_id: r.reason for r in quarantine_reasons(rows).collect()}
    found = {p: (status[i], reasons[i]) for i, p in enumerate(PAYLOADS)}
    assert found == PAYLOADS


def test_only_one_whole_object_is_a_record(spark):
    rows = _messages(spark, [bytearray(p.encode()) for p in PAYLOADS])
    kept = {r.msg_id for r in decode_records(rows).collect()}
    assert kept == {i for i, (_, reason) in enumerate(PAYLOADS.values()) if reason != "not_json"}


def test_text_fields_of_another_type_are_null(spark):
    payload = ('{"rsvp_id":1,"response":true,"event":{"event_id":123,"event_name":"x"},'
               '"group":{"group_name":{"a":1},"group_topics":[{"topic_name":5},{"topic_name":"B"}]}}')
    row = decode_records(_messages(spark, [bytearray(payload.encode())])).head()
    assert (row.response, row.event_id, row.event_name, row.group_name) == (None, None, "x", None)
    assert row.topic_names == [None, "B"]


@pytest.mark.parametrize("event, event_id", [
    ('{"event_id":"123"}', "123"), ('{"event_id" : "123"}', "123"), ('{"event_id": 123}', None),
    ('{"event_id":123,"x":{"event_id":"123"}}', None), ('{"event_id":"1","event\\u005fid":2}', None),
    ('{"event_id":"true"}', "true"), ('{"event_id":[1]}', None), ('{"event_id":"-5 "}', "-5 "),
])
def test_event_ids_are_text(spark, event, event_id):
    row = decode_records(_messages(spark, [bytearray(f'{{"event":{event}}}'.encode())])).head()
    assert row.event_id == event_id


@pytest.mark.parametrize("ms, time", [
    (1741000000999, dt.datetime(2025, 3, 3, 11, 6, 40)),
    (-1, dt.datetime(1969, 12, 31, 23, 59, 59)),
    (1741000000999000000, None),
    (-(2 ** 63), None),
])
def test_clock_out_of_range_is_null(spark, ms, time):
    payload = bytearray(b'{"rsvp_id":1,"mtime":%d}' % ms)
    assert decode_records(_messages(spark, [payload])).head().rsvp_time == time


def test_iso_times_with_any_fraction(spark):
    texts = ["2025-03-03T10:00:00Z", "2025-03-03T10:00:00.123Z", "2025-03-03T10:00:00.123456Z",
             "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso("t")).collect()
    micros = [r[0] and r[0].microsecond for r in rows]
    assert micros == [0, 123000, 123456, None, None]
