"""Dealing rows into shards of equal size by sampled splitters.

A sample of keys, drawn in proportion to size, gives the quantiles at which the rows are
cut into ranges. A range that came out overfull, as when many rows share a key, is divided
again by row number. Each row then has a place in one long line of ranges, and the
line is cut into shards where another share of all bytes is reached. So a shard's size differs
from the mean by less than the largest row, and rows with equal keys lie together
unless their range was divided or a cut falls between them.

A null key comes last. Repeated rows each get a slot of their own, columns keep any name, and
an empty table gives no rows. The same files always give the same shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.operators.joins import broadcast_if_small
from meetpulse.sources.layout import for_partitioned_write

#: Ranges before any is divided; their splitters and sizes are all the driver gets.
RANGES = 256
#: Keys drawn for each range.
DRAWN = 64
#: Rows that one task puts in order at most.
PIECE_ROWS = 1 << 22


def splitters(rows: DataFrame, total: int, ranges: int) -> list:
    """Keys that cut the rows into ranges of about equal size, from a sample by size."""
    share = F.pmod(F.xxhash64("number"), F.lit(1 << 20)) / (1 << 20)
    drawn = rows.select("key", F.floor(F.col("size") * ranges * DRAWN / total + share)
                        .alias("draws")).where("draws > 0 and key is not null")
    # The sample has a fixed size, so one task can order it.
    upto = F.sum("draws").over(Window.orderBy("key"))
    cuts = (drawn.select("key", F.floor(upto / DRAWN).alias("quantile"))
            .groupBy("quantile").agg(F.min("key").alias("key")))
    return sorted({row.key for row in cuts.select("key").collect()})


def _range_of(key: Column, cuts: list, first: int = 0) -> Column:
    """The number of cuts at or below the key, by halves."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return (F.when(key < F.lit(cuts[middle]), _range_of(key, cuts[:middle], first))
            .otherwise(_range_of(key, cuts[middle + 1:], first + middle + 1)))


def range_shards(rows: DataFrame, shards: int, size: str, key: str) -> DataFrame:
    """Every row as ``row``, with its ``shard`` from 0 on and its ``slot`` there.

    ``size`` names a column of whole numbers above zero, ``key`` one that can be ordered.
    """
    rows = rows.select(F.struct("*").alias("row"), F.col(size).cast("bigint").alias("size"),
                       F.col(key).alias("key"), F.monotonically_increasing_id().alias("number")
                       ).checkpoint()
    total = rows.agg(F.sum("size")).head()[0] or 1
    rows = rows.withColumn("range", _range_of(F.col("key"), splitters(rows, total, RANGES)))
    # A range of more than one and a half shares is overfull.
    needed = F.greatest(F.round(F.sum("size") * RANGES / total), F.count("*") / PIECE_ROWS, F.lit(1))
    ranges = rows.groupBy("range").agg(F.ceil(needed).alias("pieces"))
    rows = rows.join(F.broadcast(ranges), "range").withColumn(
        "piece", F.pmod(F.xxhash64("number"), F.col("pieces")))

    place = ["range", "piece"]
    ahead = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*place).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = sums.select(*place, F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes"),
                         F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("rows"))
    line = Window.partitionBy(*place).orderBy("key", "number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto = F.sum("size").over(line)
    lined = rows.select("row", "size", *place, upto.alias("upto"),
                        F.row_number().over(line).alias("nth")).join(broadcast_if_small(starts), place)
    # The shard is where the middle of the row lies.
    middle = (F.col("bytes") + F.col("upto")) * 2 - F.col("size")
    placed = lined.select("row", F.floor(middle * shards / (2 * total)).cast("int").alias("shard"),
                          (F.col("rows") + F.col("nth") - 1).alias("place")).checkpoint()
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(broadcast_if_small(first), "shard")
            .select("row", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(rows: DataFrame, path: str, shards: int, size: str, key: str) -> None:
    """Store the rows as Parquet in a folder for each shard."""
    (for_partitioned_write(range_shards(rows, shards, size, key), "shard")
     .write.partitionBy("shard").parquet(path))
