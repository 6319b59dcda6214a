"""A Parquet table to which only rows with new keys are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.sources.paths import exists

#: Folders that the keys are dealt into.
BUCKETS = 64

#: Tasks that the new rows of one bucket are dealt to at most.
BUCKET_PARTS = 4


class KeyedTable:
    """Rows stored in buckets by the hash of their first key column.

    ``add_absent`` adds the rows whose keys aren't stored yet. It reads the keys alone, and
    those of the buckets that the new rows fall into. If it is cut short, running it again
    adds what is missing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys
        self.columns = schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])

    def rows(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add_absent(self, rows: DataFrame, order: Column) -> None:
        """Store one row for each new key: the one that comes first in ``order``."""
        batch = rows.withColumn("order", order).select(
            *self.keys, "order", F.struct(*(c for c in self.columns if c not in self.keys)).alias("rest"),
            self._bucket().alias("bucket"))
        if exists(self.spark, self.path):
            # The batch is read twice: first for its buckets alone.
            touched = [row.bucket for row in batch.select("bucket").distinct().collect()]
            stored = self.rows().where(F.col("bucket").isin(touched)).select("bucket", *self.keys)
            batch = batch.unionByName(stored.withColumn("stored", F.lit(True)), allowMissingColumns=True)
        else:
            batch = batch.withColumn("stored", F.lit(None).cast("boolean"))
        # Whole rows are shuffled once, to where their bucket is written.
        part = F.pmod(F.xxhash64(*self.keys), F.lit(BUCKET_PARTS))
        new = (batch.withColumn("part", part).repartition("bucket", "part")
               .groupBy("bucket", "part", *self.keys)
               .agg(F.min_by("rest", "order").alias("rest"), F.count("stored").alias("stored"))
               .where("stored = 0"))
        (new.select(*self.keys, "rest.*", "bucket").select(*self.columns, "bucket")
         .write.mode("append").partitionBy("bucket").parquet(self.path))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(BUCKETS)).cast("int")
