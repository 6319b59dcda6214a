"""The incremental load: arrival bounds, late rows, and stops at any point."""

from collections import Counter

import pytest

from meetpulse.plans import incremental
from meetpulse.plans.incremental import LOG_SCHEMA, incremental_hourly_load
from meetpulse.sources.messages import arrival_options
from meetpulse.sources.tables import LoadedFacts
from tests import feed_oracle
from tests.compare import duck
from tests.conftest import tables


def expected(tables_dir):
    """Rows added and in all, for each run and hour, by walking through the messages."""
    runs = duck(tables_dir, "SELECT run_id, started_at AT TIME ZONE 'UTC' AS at FROM refresh_runs "
                            "ORDER BY run_id")
    waiting = [r for r in feed_oracle.records(tables_dir) if r["mtime"] is not None]
    total, rows = Counter(), []
    for run in runs:
        taken = [r for r in waiting if r["kafka_ts"] <= run["at"]]
        waiting = [r for r in waiting if r["kafka_ts"] > run["at"]]
        added = Counter(feed_oracle.seconds(r["mtime"]).replace(minute=0, second=0) for r in taken)
        total.update(added)
        rows += [(run["run_id"], hour, n, total[hour]) for hour, n in added.items()]
    return sorted(rows)


def found(df):
    return sorted(map(tuple, df.collect()))


def test_each_run_adds_what_arrived(spark):
    assert found(incremental_hourly_load(spark, tables("sf0.01"))) == expected(tables("sf0.01"))


def test_a_stop_between_write_and_log_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    """Each call is cut short once after its rows are written, then started again."""
    d, work = tables("sf0.001"), str(tmp_path / "load")
    commit, stops = LoadedFacts.commit, []

    def stopped(self, entries, load):
        if len(stops) % 2 == 0:
            stops.append(load)
            raise KeyboardInterrupt
        stops.append(load)
        commit(self, entries, load)

    monkeypatch.setattr(LoadedFacts, "commit", stopped)
    monkeypatch.setattr(incremental, "LOADED_RUNS", 100)
    for _ in range(3):
        with pytest.raises(KeyboardInterrupt):
            incremental_hourly_load(spark, d, work, max_runs=100)
        result = incremental_hourly_load(spark, d, work, max_runs=100)
    assert len(stops) == 6 and found(result) == expected(d)
    stored = LoadedFacts(spark, work, LOG_SCHEMA).rows()
    assert stored.count() == sum(added for *_, added, _ in expected(d))
    assert found(incremental_hourly_load(spark, d, work)) == found(result)


def test_kafka_positions_surround_the_arrival_range():
    assert arrival_options(None, 5_999) == {"endingTimestamp": "6"}
    assert arrival_options(1_500, 5_000) == {"endingTimestamp": "6", "startingTimestamp": "1"}
