"""Stored tables: the hourly fact table and the report tables, as Parquet.

The fact table is partitioned by ``date`` and ``hour`` of the RSVP time, so a
report over a trailing range reads only the partitions of that range and a
reload replaces only the hours it loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.schema import FACT_COLUMNS, FACT_SCHEMA
from meetpulse.sources.layout import for_partitioned_write
from meetpulse.sources.paths import exists, list_dirs

FACT_PARTITIONS = ["date", "hour"]
STORED_FACT_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("date", T.DateType())])


def scan_table(spark: SparkSession, path: str, schema: T.StructType = FACT_SCHEMA,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a stored table with an explicit schema, so an empty table still resolves.

    ``fmt`` and ``options`` name any Spark data source (a document-store
    connector takes its database and collection as options and no path).
    """
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return df.select(*schema.fieldNames())


def scan_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned fact table; ``date`` stays available for partition pruning.

    Rows without a time only hold the place of an hour that was emptied.
    """
    return spark.read.schema(STORED_FACT_SCHEMA).parquet(path).where("time is not null")


def create_empty_facts(spark: SparkSession, path: str) -> None:
    """Create an empty fact table so that readers resolve before the first load."""
    (spark.createDataFrame([], STORED_FACT_SCHEMA).write.mode("append")
     .partitionBy(*FACT_PARTITIONS).parquet(path))


def _with_date(facts: DataFrame) -> DataFrame:
    """Fact rows with their ``date``, laid out by (date, hour) for the write."""
    return for_partitioned_write(
        facts.select(*FACT_COLUMNS, F.to_date("time").alias("date")), *FACT_PARTITIONS)


def append_facts(facts: DataFrame, path: str) -> None:
    """Append fact rows; nothing already stored is changed."""
    _with_date(facts).write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(path)


def _stored_hours(spark: SparkSession, path: str, beg: Column, end: Column) -> DataFrame:
    """A row without a time for each stored hour of the range, found by folder names alone."""
    found = [(day.split("=")[1], int(hour.split("=")[1])) for day in list_dirs(spark, path)
             if day.startswith("date=") for hour in list_dirs(spark, f"{path}/{day}")]
    hours = spark.createDataFrame(found, "date string, hour int").withColumn(
        "date", F.to_date("date"))
    start = F.timestamp_seconds(F.unix_seconds(F.col("date").cast("timestamp"))
                                + F.col("hour") * 3600)
    return hours.where((start >= beg) & (start < end))


def overwrite_fact_hours(facts: DataFrame, path: str, beg: Column | None = None,
                         end: Column | None = None) -> None:
    """Replace the stored hours that ``facts`` has, and all of ``[beg, end)`` if given.

    Re-running a load for the same hours therefore stores each hour once, and an hour
    that has no rows any more loses its old ones.
    """
    rows, spark = _with_date(facts), facts.sparkSession
    if beg is not None and exists(spark, path):
        rows = rows.unionByName(_stored_hours(spark, path, beg, end), allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FACT_PARTITIONS).parquet(path))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Replace a stored (report) table in full, never appending."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if path:
        writer.save(path)
    else:
        writer.save()


class LoadedFacts:
    """An hourly fact table that takes additions exactly once.

    Each load writes its rows under an id of its own and then logs that id. Readers see the
    rows of logged loads alone, so a load cut short before its log entry counts for nothing,
    and the next attempt may write the same rows again.
    """

    def __init__(self, spark: SparkSession, root: str, log_schema: T.StructType):
        self.spark, self.path, self.log_path = spark, f"{root}/facts", f"{root}/log"
        self.log_schema = T.StructType([*log_schema.fields, T.StructField("load", T.StringType())])
        self.schema = T.StructType([*STORED_FACT_SCHEMA.fields, T.StructField("run_id", T.LongType()),
                                    T.StructField("load", T.StringType())])

    def log(self) -> DataFrame:
        if not exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], self.log_schema)
        return self.spark.read.schema(self.log_schema).parquet(self.log_path)

    def write(self, facts: DataFrame) -> str:
        """Add fact rows with their ``run_id`` to the hours they belong to, not yet visible."""
        load = uuid.uuid4().hex
        (for_partitioned_write(facts.select(*FACT_COLUMNS, "run_id", F.to_date("time").alias("date"),
                                            F.lit(load).alias("load")), *FACT_PARTITIONS)
         .write.mode("append").partitionBy(*FACT_PARTITIONS, "load").parquet(self.path))
        return load

    def written(self, load: str) -> DataFrame:
        """The rows of one load, logged or not."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).parquet(self.path)
                .where(F.col("load") == load))

    def commit(self, entries: DataFrame, load: str) -> None:
        """Log a load; a single file appears at once, so it counts whole or not at all."""
        (entries.withColumn("load", F.lit(load)).select(*self.log_schema.fieldNames())
         .coalesce(1).write.mode("append").parquet(self.log_path))

    def rows(self) -> DataFrame:
        """All fact rows of logged loads."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        logged = F.broadcast(self.log().select("load").distinct())
        return self.spark.read.schema(self.schema).parquet(self.path).join(logged, "load", "left_semi")
