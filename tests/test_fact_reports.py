"""Fact-table jobs against reference SQL run by DuckDB on the same tables."""

import pytest

from meetpulse.plans import archive, facts
from tests.compare import assert_same_rows, duck

CASES = [
    (facts.scan_fact_table, facts.SCAN_FACT_TABLE_SQL),
    (facts.filter_time_range, facts.FILTER_TIME_RANGE_SQL),
    (facts.filter_country, facts.FILTER_COUNTRY_SQL),
    (facts.enrich_state_name, facts.ENRICH_STATE_NAME_SQL),
    (facts.rsvps_by_country, facts.RSVPS_BY_COUNTRY_SQL),
    (facts.groups_by_state, facts.GROUPS_BY_STATE_SQL),
    (facts.topic_frequencies, facts.TOPIC_FREQUENCIES_SQL),
    (facts.top_topic_by_country, facts.TOP_TOPIC_BY_COUNTRY_SQL),
    (facts.top_topic_overall, facts.TOP_TOPIC_OVERALL_SQL),
    (facts.unknown_state_codes, facts.UNKNOWN_STATE_CODES_SQL),
    (facts.fact_hour_duplicates, facts.FACT_HOUR_DUPLICATES_SQL),
    (facts.country_counts_every_hour, facts.COUNTRY_COUNTS_EVERY_HOUR_SQL),
    (facts.state_groups_every_hour, facts.STATE_GROUPS_EVERY_HOUR_SQL),
    (facts.top_topics_every_hour, facts.TOP_TOPICS_EVERY_HOUR_SQL),
    (facts.trailing_hours, facts.TRAILING_HOURS_SQL),
    (facts.hour_labels, facts.HOUR_LABELS_SQL),
    (archive.project_nested_rsvps, archive.PROJECT_NESTED_SQL),
    (archive.topic_names_of_rsvps, archive.TOPIC_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import tables
    d = tables(scale)
    assert_same_rows(job(spark, d).collect(), duck(d, sql))
