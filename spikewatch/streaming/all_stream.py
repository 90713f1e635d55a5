"""The all-streaming detector: window counts and word statistics travel through two
topics and meet in a stream-stream interval join.

1. The counter publishes running window counts (with post ids) to the counts topic.
2. The statistician reads that topic and keeps, for each word, how many windows it had, their sum and
   their sum of squares. A new total of a known window replaces the old one in the sums, so a
   micro-batch costs only what its own words cost, however long the topic is. It publishes each
   changed word's statistics to the stats topic.
3. The joiner reads both topics as streams, watermarks window ends and stats end times,
   and left-joins each window to the stats of its word that ended within the lookback
   before the window end. Spark keeps join state per word and evicts it by watermark, so
   the state stays bounded however long the stream runs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spikewatch.operators import messages as G
from spikewatch.streaming.detector import DetectorSettings, window_counts_stream
from spikewatch.streaming.sinks import last_per_key, read_batches, write_batch
from spikewatch.streaming.topics import FolderTopic, start_publisher

# Ship this module's code with its state function, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDER_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("kafka_ts", T.TimestampType()),
    ]
)
JOINED_COLUMNS = ["word", "window_start", "window_end", "mentions", "latest_endtime", "avg_mentions", "std_mentions"]


def start_counter(
    log_stream: DataFrame,
    counts_topic: FolderTopic,
    checkpoint: str,
    settings: DetectorSettings = DetectorSettings(),
    available_now: bool = False,
) -> StreamingQuery:
    counts = window_counts_stream(log_stream, settings, with_ids=True)
    return start_publisher(G.encode_counts(counts), counts_topic, checkpoint, available_now=available_now)


STATS_STATE = "windows bigint, total bigint, squares decimal(38,0), latest bigint, ends array<bigint>, counts array<bigint>"


def update_statistics(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Take one word's new window totals (``end`` in seconds, ``mentions``) into its statistics.

    Windows that ended before the watermark can change no more, so only their share in the sums is kept.
    """
    windows, total, squares, latest, ends, counts = state.get if state.exists else (0, 0, 0, 0, [], [])
    known = dict(zip(ends, counts, strict=True))
    squares = int(squares)
    for batch in batches:
        for end, mentions in zip(batch["end"].tolist(), batch["mentions"].tolist(), strict=True):
            before = known.get(end, 0)
            if mentions > before:  # running totals only grow; an older one may arrive in the same batch
                windows += before == 0
                total += mentions - before
                squares += mentions**2 - before**2
                known[end] = mentions
                latest = max(latest, end) if windows > 1 else end
    passed = state.getCurrentWatermarkMs() // 1000
    open_ = {end: n for end, n in known.items() if end > passed}
    state.update((windows, total, Decimal(squares), latest, list(open_), list(open_.values())))
    spread = (windows * squares - total**2) / (windows * (windows - 1)) if windows > 1 else None
    yield pd.DataFrame({
        "word": [key[0]], "latest": [latest], "avg_mentions": [total / windows],
        # As a float column, so that a missing deviation does not change the type.
        "std_mentions": pd.Series([None if spread is None else math.sqrt(spread)], dtype="float64"),
    })


def start_statistician(
    spark: SparkSession,
    counts_topic: FolderTopic,
    stats_topic: FolderTopic,
    checkpoint: str,
    correction_days: int = 7,
    available_now: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep each word's lifetime statistics from the counts topic, and publish those that change.

    The totals of windows are remembered for ``correction_days``, in which they can still be corrected.
    ``max_files`` bounds how many of the topic's files are taken up at once.
    """
    counts = G.decode_counts(_topic_stream(spark, counts_topic, max_files), topic=None).where("mentions > 0")
    totals = counts.withWatermark("window_end", f"{correction_days} days").select(
        "word", "window_end", F.unix_seconds("window_end").alias("end"), F.col("mentions").cast("bigint").alias("mentions")
    )
    stats = totals.groupBy("word").applyInPandasWithState(
        update_statistics, "word string, latest bigint, avg_mentions double, std_mentions double", STATS_STATE,
        "update", GroupStateTimeout.NoTimeout,
    )
    messages = G.encode_stats(stats.withColumn("latest_endtime", F.timestamp_seconds("latest")))
    return start_publisher(messages, stats_topic, checkpoint, available_now=available_now)


def _topic_stream(spark: SparkSession, topic: FolderTopic, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FOLDER_TOPIC_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return (
        reader.parquet(f"{topic.path.rstrip('/')}/batch_id=*")
        .select(
            F.lit(0).alias("kafka_partition"),
            F.lit(0).cast("bigint").alias("kafka_offset"),
            "kafka_ts",
            F.lit(topic.topic).alias("topic"),
            "key",
            "value",
        )
    )


def start_joiner(
    spark: SparkSession,
    counts_topic: FolderTopic,
    stats_topic: FolderTopic,
    output: str,
    checkpoint: str,
    watermark_minutes: int = 15,
    lookback_minutes: int = 30,
    available_now: bool = False,
) -> StreamingQuery:
    counts = (
        G.decode_counts(_topic_stream(spark, counts_topic), topic=None)
        .select("word", "window_start", "window_end", "mentions")
        .withWatermark("window_end", f"{watermark_minutes} minutes")
    )
    stats = (
        G.decode_stats(_topic_stream(spark, stats_topic), topic=None)
        .select(F.col("word").alias("stats_word"), "latest_endtime", "avg_mentions", "std_mentions")
        .withWatermark("latest_endtime", f"{watermark_minutes} minutes")
    )
    cond = F.expr(
        f"word = stats_word AND latest_endtime BETWEEN window_end - INTERVAL {lookback_minutes} MINUTES AND window_end"
    )
    joined = counts.join(stats, cond, "leftOuter").select(*JOINED_COLUMNS)
    writer = (
        joined.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_joined(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output).select(*JOINED_COLUMNS)


def read_final_counts(spark: SparkSession, counts_topic: FolderTopic) -> DataFrame:
    decoded = G.decode_counts(counts_topic.read(spark), topic=None).withColumnRenamed("kafka_offset", "batch_id")
    return last_per_key(decoded, ["word", "window_start"]).select("word", "window_start", "window_end", "ids", "mentions")
