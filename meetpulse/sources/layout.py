"""Row layout before a partitioned write."""

from __future__ import annotations

from pyspark.sql import DataFrame


def for_partitioned_write(df: DataFrame, *cols: str) -> DataFrame:
    """Group the rows of each output partition before a ``partitionBy(*cols)`` write.

    Adaptive execution sizes the write tasks: small output partitions share a
    task, and one that is too large for a task, such as a busy hour, is split.
    """
    return df.hint("rebalance", *cols)
