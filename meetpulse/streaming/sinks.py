"""Result-topic sinks: JSON text to a Kafka topic or to a folder of text files.

Both are exactly-once with a checkpoint: the file sink commits each
micro-batch in its metadata log, and readers of the folder see committed
batches only. Every query gets its own checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery



@dataclass
class TopicSink:
    """Where a result topic is written: ``kind`` is ``"files"`` or ``"kafka"``."""

    location: str
    kind: str = "files"
    options: dict = field(default_factory=dict)

    def start(self, values: DataFrame, checkpoint: str, output_mode: str = "append",
              available_now: bool = True, name: str | None = None) -> StreamingQuery:
        """Start writing a streaming DataFrame with one string column ``value``."""
        writer = (values.select(F.col("value").cast("string").alias("value")).writeStream
                  .outputMode(output_mode).option("checkpointLocation", checkpoint))
        if name:
            writer = writer.queryName(name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        if self.kind == "kafka":
            writer = writer.format("kafka").option("topic", self.location).options(**self.options)
        else:
            writer = writer.format("text").option("path", self.location).options(**self.options)
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """Committed messages of the topic, as ``value`` strings."""
        if self.kind == "kafka":
            return (spark.read.format("kafka").option("subscribe", self.location)
                    .option("startingOffsets", "earliest").options(**self.options).load()
                    .select(F.col("value").cast("string").alias("value")))
        return spark.read.text(self.location)


def start_table_sink(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                     available_now: bool = True) -> StreamingQuery:
    """Exactly-once Parquet sink for typed streaming output."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
