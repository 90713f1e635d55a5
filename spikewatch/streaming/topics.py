"""Publishing streams as keyed messages, to a Kafka topic or to a folder that stands in
for one, and reading the folder back as a log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.streaming.sinks import read_batches, write_batch


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as one Parquet folder per micro-batch (``batch_id=<n>``).

    Like the Kafka sink with a checkpoint, a replayed micro-batch rewrites its own
    messages, so each batch's messages are present exactly once.
    """

    path: str
    topic: str

    def read(self, spark: SparkSession) -> DataFrame:
        """The messages as a log: partition 0, offset = batch id, in batch order."""
        return read_batches(spark, self.path).select(
            F.lit(0).alias("kafka_partition"),
            F.col("batch_id").cast("bigint").alias("kafka_offset"),
            "kafka_ts",
            F.lit(self.topic).alias("topic"),
            "key",
            "value",
            "batch_id",
        )


def start_publisher(
    messages: DataFrame,
    sink: KafkaTopic | FolderTopic,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Send a stream of ``key``/``value`` rows to a topic, with a checkpoint."""
    if isinstance(sink, KafkaTopic):
        writer = (
            messages.select("key", F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.topic)
        )
    else:

        def write(batch: DataFrame, batch_id: int) -> None:
            write_batch(
                batch.select(
                    "key", F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("kafka_ts")
                ),
                sink.path,
                batch_id,
            )

        writer = messages.writeStream.foreachBatch(write)
    writer = writer.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_console(
    stream: DataFrame,
    output_mode: str = "update",
    processing_time: str | None = None,
    rows: int = 20,
    available_now: bool = False,
) -> StreamingQuery:
    """Print each micro-batch to the driver's standard output, for inspection only."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", str(rows))
        .option("truncate", "false")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
