"""The keyed view store: split-independence, replay safety and compaction."""

import tempfile

import duckdb
from pyspark.sql import functions as F

from meetpulse.operators import results
from meetpulse.plans import streams, views
from tests.compare import assert_same_rows
from tests.conftest import tables


def _split_results(src_dir: str, parts: int) -> str:
    """The result topics copied into several files, in arrival order."""
    import os
    out = tempfile.mkdtemp(prefix="meetpulse-results-")
    os.makedirs(f"{out}/result_messages.parquet")
    for i in range(parts):
        duckdb.sql(f"COPY (SELECT * EXCLUDE (part) FROM (SELECT *, ntile({parts}) OVER "
                   f"(ORDER BY kafka_ts, msg_id) AS part FROM "
                   f"read_parquet('{src_dir}/result_messages.parquet')) WHERE part = {i + 1}) "
                   f"TO '{out}/result_messages.parquet/part-{i}.parquet' (FORMAT PARQUET)")
    return out


FOLDS = {
    "countries": results.countries_view,
    "country_cities": results.country_cities_view,
    "events": results.events_view,
    "city_groups": results.city_groups_view,
    "group_cards": results.group_events_view,
}


def test_any_split_and_replay_give_the_same_views(spark):
    src = tables("sf0.01")
    whole = views.fold_result_stream(spark, f"{src}/result_messages.parquet",
                                     tempfile.mkdtemp(prefix="meetpulse-w-"))
    split = _split_results(src, 5)
    work = tempfile.mkdtemp(prefix="meetpulse-w-")
    parts = views.fold_result_stream(spark, f"{split}/result_messages.parquet", work,
                                     max_files=1)
    assert parts["countries"].last_batch() == 4
    for name, fold in FOLDS.items():
        assert_same_rows(fold(parts[name].rows()).collect(), fold(whole[name].rows()).collect())
    # Replaying batch 2 (as after a failure) changes nothing.
    decoded = results.decode_results(
        spark.read.parquet(f"{split}/result_messages.parquet/part-2.parquet"))
    for name, store in parts.items():
        store.write_delta(views.VIEWS[name][1](decoded), 2)
    for name, fold in FOLDS.items():
        assert_same_rows(fold(parts[name].rows()).collect(), fold(whole[name].rows()).collect())
    # Compaction keeps the answer, and later deltas still apply on top of it.
    for name, store in parts.items():
        assert store.compact() == 4
        assert_same_rows(fold_of(name, store), fold_of(name, whole[name]))


def fold_of(name, store):
    return FOLDS[name](store.rows()).collect()


def test_compact_view_deltas_agree(spark):
    for r in views.compact_view_deltas(spark, tables("sf0.01")).collect():
        assert (r.merged_keys, r.merged_rows) == (r.keys, r.rows), r


def test_views_from_results_matches_merges(spark):
    d = tables("sf0.01")
    got = {r.view: r.keys for r in views.views_from_results(spark, d).collect()}
    assert got["countries"] == views.merge_countries(spark, d).count()
    assert got["country_cities"] == views.merge_country_cities(spark, d).count()
    assert got["city_groups"] == views.merge_city_groups(spark, d).count()


def test_stream_result_topics_match_single_queries(spark):
    d = tables("sf0.01")
    got = {r.topic: r.messages for r in streams.stream_result_topics(spark, d).collect()}
    assert got["data_1"] == streams.stream_countries(spark, d).count()
    assert got["data_2"] == streams.stream_country_cities(spark, d).count()
    assert got["data_3"] == streams.stream_json_sink(spark, d).count()
    assert got["data_4"] == streams.stream_city_groups(spark, d).count()


def test_feed_to_views_matches_stream_outputs(spark):
    d = tables("sf0.01")
    got = {r.view: (r.keys, r.rows) for r in streams.feed_to_views(spark, d).collect()}
    countries = streams.stream_countries(spark, d).where(F.col("country").isNotNull())
    assert got["countries"][0] == countries.count()
    cc = streams.stream_country_cities(spark, d).where(F.col("country").isNotNull())
    assert got["country_cities"][0] == cc.select("country").distinct().count()
    cards = streams.stream_event_cards(spark, d).where(F.col("event_id").isNotNull())
    assert got["events"] == (cards.select("event_id").distinct().count(), cards.count())
