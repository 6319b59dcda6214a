"""Physical plans keep their scale properties: pushed filters, pruned columns,
broadcast joins of small sides and partial aggregation before shuffles."""

from meetpulse.plans import facts, feed, views
from tests.conftest import tables


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_report_filters_and_columns_reach_the_scan(spark):
    plan = _plan(facts.rsvps_by_country(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan
    assert "ReadSchema: struct<group_country:string,time:timestamp>" in plan
    assert plan.count("HashAggregate") >= 2  # partial, then final after the shuffle


def test_state_dimension_is_broadcast(spark):
    plan = _plan(facts.groups_by_state(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EqualTo(group_country,us)" in plan


def test_decode_reads_only_id_and_payload(spark):
    plan = _plan(feed.decode_rsvps(spark, tables("sf0.01")))
    assert "ReadSchema: struct<msg_id:bigint,value:binary>" in plan


def test_clocks_need_one_parse(spark):
    """Only a text field that looks like another kind is looked up in the payload again."""
    assert _plan(feed.epoch_ms_to_time(spark, tables("sf0.01"))).count("from_json") == 1


def test_lookups_filter_route_at_the_scan(spark):
    plan = _plan(views.events_for_group(spark, tables("sf0.01")))
    assert "EqualTo(route,/streaming/group_event/)" in plan
    assert "EqualTo(topic,data_5)" in plan
