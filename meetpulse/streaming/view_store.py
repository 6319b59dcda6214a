"""A keyed view on plain Parquet that is safe to replay: deltas by batch id,
merged on read, compacted into versions.

Layout under ``root``::

    deltas/batch_id=<n>/        rows contributed by micro-batch n
    versions/upto=<n>/          compacted view through batch n, in order of its key
    keys/upto=<n>/              its keys by their normalized text

Writing a delta overwrites exactly its own ``batch_id`` folder, so a
micro-batch replayed after a failure replaces its earlier attempt and nothing
is counted twice. Readers take the newest complete version (one whose write
committed: its key index has ``_SUCCESS``) plus the deltas after it (partition pruning
on ``batch_id`` skips the rest) and fold them with the view's compaction
function. Compaction writes a new version folder next to the old ones, so a
reader never sees a half-written version and the job never overwrites a path
it is reading.

A reader who needs a few keys has them filtered before anything is folded. Since
versions are stored in order of the key, the scan skips the files that can't hold them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.keys import normalized, with_keys
from meetpulse.sources.layout import for_partitioned_write
from meetpulse.sources.paths import exists, list_dirs


class ViewStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 compact: Callable[[DataFrame], DataFrame], key: str | None = None):
        self.key = key or schema.fieldNames()[0]
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.compact_rows = compact

    @property
    def _deltas(self) -> str:
        return f"{self.root}/deltas"

    def current_version(self) -> int | None:
        """The batch id of the newest committed version, if any; its keys are written last."""
        done = [int(d.split("=", 1)[1]) for d in list_dirs(self.spark, f"{self.root}/keys")
                if d.startswith("upto=")
                and exists(self.spark, f"{self.root}/keys/{d}/_SUCCESS")]
        return max(done) if done else None

    def write_delta(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows (pre-compacted) under its batch id."""
        (self.compact_rows(rows.select(*self.schema.fieldNames())).write.mode("overwrite")
         .parquet(f"{self._deltas}/batch_id={batch_id}"))

    def write_batches(self, rows: DataFrame) -> None:
        """Store the rows of many batches at once; ``rows`` carries ``batch_id``.

        Only the batch folders present in ``rows`` are replaced.
        """
        (for_partitioned_write(rows.select(*self.schema.fieldNames(), "batch_id"), "batch_id")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(self._deltas))

    def rows(self, through: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """All view rows: newest version plus later deltas (up to batch ``through``
        when given), compacted on read. With ``keys``, only the rows of those keys."""
        upto = self.current_version()
        parts = [] if upto is None else [self.spark.read.schema(self.schema).parquet(
            f"{self.root}/versions/upto={upto}")]
        return self._folded(parts + self._deltas_after(upto, through), keys)

    def _folded(self, parts: list[DataFrame], keys: DataFrame | None = None) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return self.compact_rows(out if keys is None else with_keys(out, self.key, keys))

    def key_index(self) -> DataFrame:
        """``normalized, key`` of every key in the view, without reading its rows."""
        upto = self.current_version()
        parts = [self._keys(delta) for delta in self._deltas_after(upto)]
        if upto is not None:
            parts.append(self.spark.read.parquet(f"{self.root}/keys/upto={upto}"))
        out = self._keys(self.spark.createDataFrame([], self.schema))
        for part in parts:
            out = out.unionByName(part)
        return out if len(parts) == 1 else out.distinct()

    def _keys(self, rows: DataFrame) -> DataFrame:
        key = F.col(self.key)
        return rows.select(normalized(key).alias("normalized"), key.cast("string").alias("key"))

    def _deltas_after(self, upto: int | None, through: int | None = None) -> list[DataFrame]:
        pending = [b for b in self._batch_ids()
                   if (upto is None or b > upto) and (through is None or b <= through)]
        if not pending:
            return []
        # Only the folders after the compacted version are handed to Spark,
        # so a read lists the files of the pending deltas, not of all deltas.
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        paths = [f"{self._deltas}/batch_id={b}" for b in pending]
        return [self.spark.read.schema(schema).option("basePath", self._deltas)
                .parquet(*paths).drop("batch_id")]

    def _batch_ids(self) -> list[int]:
        """Stored batch ids, from the folder names alone."""
        return sorted(int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self._deltas)
                      if d.startswith("batch_id="))

    def last_batch(self) -> int | None:
        """The newest stored batch id."""
        ids = self._batch_ids()
        return ids[-1] if ids else None

    def compact(self) -> int | None:
        """Write a new version holding everything through the last delta."""
        upto = self.last_batch()
        if upto is None or upto == self.current_version():
            return self.current_version()
        version = f"{self.root}/versions/upto={upto}"
        (self.rows(through=upto).repartitionByRange(self.key).sortWithinPartitions(self.key)
         .write.mode("overwrite").parquet(version))
        keys = self._keys(self.spark.read.schema(self.schema).parquet(version)).distinct()
        (keys.repartitionByRange("normalized").sortWithinPartitions("normalized")
         .write.mode("overwrite").parquet(f"{self.root}/keys/upto={upto}"))
        return upto
