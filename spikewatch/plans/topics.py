"""Reports over the intermediate topics (``word_messages``): snapshots, decoded window
counts and word statistics, and their interval join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators import messages as G
from spikewatch.sources.log import decode_text
from spikewatch.sources.tables import read_table

MESSAGES = "word_messages"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def topic_snapshot(spark: SparkSession, folder: str, topic: str = "word_counts") -> DataFrame:
    """A whole topic as text rows, earliest to latest offset."""
    return (
        messages(spark, folder)
        .where(F.col("topic") == topic)
        .select(
            "kafka_partition",
            "kafka_offset",
            "kafka_ts",
            decode_text("key").alias("key_text"),
            decode_text("value").alias("value_text"),
        )
    )


def counts_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Window-count messages decoded into typed rows, one per message."""
    return G.decode_counts(messages(spark, folder)).drop("kafka_ts")


def stats_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Word-stats messages decoded into typed rows, one per message."""
    return G.decode_stats(messages(spark, folder)).drop("kafka_ts")


def counts_topic_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The final running total per word and window from the counts topic."""
    return G.latest_counts(G.decode_counts(messages(spark, folder)))


def stats_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Final window counts joined to word stats ending within 30 minutes before the window
    end; windows without such stats are kept once with nulls."""
    counts = counts_topic_latest(spark, folder)
    stats = G.decode_stats(messages(spark, folder))
    return G.interval_join_stats(counts, stats)
