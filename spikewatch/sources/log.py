"""Message logs: a topic on a Kafka broker, or a Parquet copy of one.

Both are presented with the same columns (``kafka_partition``, ``kafka_offset``,
``kafka_ts``, ``topic``, ``key``, ``value``), so every operator downstream works on
either. A message is identified by (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.schema import LOG_SCHEMA

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the log columns."""
    return df.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        "topic",
        "key",
        "value",
    )


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A whole topic as a batch DataFrame, from ``starting_offsets`` to ``ending_offsets``."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_columns(reader.load())


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A topic as a stream. ``starting_offsets`` only applies to a query's first start;
    a restart resumes from the offsets its checkpoint committed.

    ``max_offsets_per_trigger`` bounds a micro-batch (and so the words a batch can touch);
    ``min_partitions`` splits the topic's partitions into more Spark tasks without a
    shuffle, so the per-message payload reader uses every core even when the topic has
    few partitions."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_columns(reader.load())


def read_log_copy(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """A Parquet copy of a log (file or folder), optionally narrowed to one topic."""
    df = spark.read.parquet(path).select(*LOG_COLUMNS)
    return df.where(F.col("topic") == topic) if topic is not None else df


def stream_log_copy(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet log files as a stream; each new file is a new slice of the log."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*LOG_COLUMNS)


def stream_log_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, one file or a folder of files, as a stream: the whole
    log in one slice, and files that are added to the folder later as new slices."""
    # As a pattern, since Spark's file stream takes a plain path for a folder only.
    return spark.readStream.schema(LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/{name}.parque[t]").select(*LOG_COLUMNS)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key``/``value`` rows to a topic in one batch."""
    (
        df.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def decode_text(col: str) -> F.Column:
    """Binary to text as UTF-8; invalid sequences become U+FFFD; null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string"))
