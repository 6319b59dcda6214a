"""Shards of equal size, whatever the keys. All rows are made up."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meetpulse.llm.range_shards import range_shards, write_shards


def shards_of(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r)
    return found


def check(found, rows, shards):
    """Every row once, slots without gaps, and sizes less than the largest row from the mean."""
    assert sorted(r.row.id for r in found) == sorted(r.id for r in rows)
    mean, largest = sum(r.size for r in rows) / shards, max(r.size for r in rows)
    groups = shards_of(found)
    assert set(groups) <= set(range(shards))
    for shard in range(shards):
        assert sorted(r.slot for r in groups[shard]) == list(range(len(groups[shard])))
        assert abs(sum(r.row.size for r in groups[shard]) - mean) <= largest


def rows_with(spark, key, size, n=5000):
    return spark.range(n).select("id", F.expr(size).cast("bigint").alias("size"),
                                 F.expr(key).alias("key"), F.lit("x").alias("shard"))


@pytest.mark.parametrize("key,size", [
    ("hash(id)", "1 + id % 90"),
    ("if(id % 3 = 0, 7, hash(id))", "10"),  # a third of the rows share a key
    ("cast(null as int)", "5"),
    ("cast(id % 2 as string)", "1 + pow(id % 7, 4)"),
    ("id", "if(id = 9, 100000, 1)"),  # one row outweighs a shard
])
def test_any_keys_give_equal_shards(spark, key, size):
    rows = rows_with(spark, key, size)
    check(range_shards(rows, 16, "size", "key").collect(), rows.collect(), 16)


def test_few_rows_of_a_key_stay_together(spark):
    rows = rows_with(spark, "id div 5", "1")
    shards = defaultdict(set)
    for r in range_shards(rows, 4, "size", "key").collect():
        shards[r.row.key].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 2, "a")] * 50, "id int, size int, key string")
    check(range_shards(rows, 3, "size", "key").collect(), rows.collect(), 3)
    assert range_shards(rows.limit(0), 3, "size", "key").collect() == []


def test_written_shards_hold_the_rows(spark, tmp_path):
    rows = rows_with(spark, "hash(id)", "3", 100)
    write_shards(rows, str(tmp_path / "out"), 4, "size", "key")
    check(spark.read.parquet(str(tmp_path / "out")).collect(), rows.collect(), 4)
