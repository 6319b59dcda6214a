"""Looking rows up by a set of keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many keys are looked up by a filter of the scan, more by a join.
FILTERED_KEYS = 1000


def normalized(key: Column) -> Column:
    """A key without spaces at its ends and in lower case, as text."""
    return F.lower(F.trim(key.cast("string")))


def with_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is one of the keys, which are the only column of ``keys``."""
    wanted = keys.toDF("_wanted").where("_wanted is not null").distinct()
    few = wanted.limit(FILTERED_KEYS + 1).collect()
    if len(few) <= FILTERED_KEYS:
        return rows.where(F.col(column).isin([row[0] for row in few]))
    return rows.join(wanted, F.col(column) == F.col("_wanted"), "left_semi")
