"""Property tests on generated input."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from meetpulse.functions.time import epoch_ms_to_time, tumbling_window
from meetpulse.operators import backfill
from meetpulse.operators.lookups import parse_group_id
from meetpulse.schema import FACT_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)
FEW = settings(max_examples=15, deadline=None)


@FEW
@given(st.lists(st.one_of(st.none(), st.integers(-10**13, 10**13)), min_size=1, max_size=30))
def test_epoch_ms_floors_to_the_second(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    got = [r.t for r in df.select(epoch_ms_to_time("ms").alias("t")).collect()]
    want = [None if v is None else EPOCH + dt.timedelta(seconds=v // 1000) for v in values]
    assert got == want


@FEW
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" 0123456789+-x", max_size=8)),
                min_size=1, max_size=30))
def test_group_id_parsing(spark, args):
    df = spark.createDataFrame([(a,) for a in args], "arg string")
    got = [r.g for r in df.select(parse_group_id(F.col("arg")).alias("g")).collect()]

    def parse(a):
        if a is None:
            return None
        s = a.strip(" ")
        body = s[1:] if s[:1] in "+-" else s
        if not body.isdigit():
            return None
        v = int(s)
        return v if -(1 << 63) <= v < (1 << 63) else None

    assert got == [parse(a) for a in args]


@FEW
@given(st.lists(st.integers(-10**9, 4 * 10**9), min_size=1, max_size=30))
def test_windows_align_to_the_epoch(spark, seconds):
    df = spark.createDataFrame([(EPOCH + dt.timedelta(seconds=s),) for s in seconds], "t timestamp")
    got = [(r.w.start, r.w.end) for r in df.select(tumbling_window("t").alias("w")).collect()]
    want = [(EPOCH + dt.timedelta(seconds=s // 36000 * 36000),
             EPOCH + dt.timedelta(seconds=s // 36000 * 36000 + 36000)) for s in seconds]
    assert got == want


BASE = dt.datetime(2025, 2, 3)
row = st.tuples(st.sampled_from(["us", "gb", None]), st.integers(0, 30 * 3600),
                st.lists(st.sampled_from(["a", "b", "c"]), max_size=3))


@FEW
@given(st.lists(row, min_size=1, max_size=25))
def test_backfill_equals_report_at_every_hour(spark, rows):
    # Made-up fact rows over 30 hours, many of them on whole hours or seconds.
    data = []
    for country, sec, topics in rows:
        t = BASE + dt.timedelta(seconds=sec - sec % 600 if sec % 7 == 0 else sec)
        data.append((country, "g", None, topics, t.month, t.day, t.hour, t))
    facts = spark.createDataFrame(data, FACT_SCHEMA)
    start, end = BASE + dt.timedelta(hours=1), BASE + dt.timedelta(hours=31)
    counts = backfill.country_counts_every_hour(facts, 6, start, end).collect()
    tops = backfill.top_topics_every_hour(facts, 6, start, end).collect()
    got_counts = {(r.hour_end, r.country): r["count"] for r in counts}
    got_tops = {(r.hour_end, r.country): (r.topic, r["count"]) for r in tops}
    want_counts, want_tops = {}, {}
    h = start
    while h <= end:
        inside = [d for d in data if h - dt.timedelta(hours=6) <= d[7] <= h]
        topics = {}
        for d in inside:
            want_counts[(h, d[0])] = want_counts.get((h, d[0]), 0) + 1
            for t in d[3]:
                topics.setdefault(d[0], {}).setdefault(t, 0)
                topics[d[0]][t] += 1
        for country, counts_of in topics.items():
            best = min(counts_of.items(), key=lambda kv: (-kv[1], kv[0]))
            want_tops[(h, country)] = best
        h += dt.timedelta(hours=1)
    assert got_counts == want_counts
    assert got_tops == want_tops
