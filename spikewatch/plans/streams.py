"""Streaming jobs run to completion over a log table (``availableNow`` trigger), with
their results read back from the jobs' own outputs.

Each run gets fresh output and checkpoint folders below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators import baselines as B
from spikewatch.session import scratch_folder
from spikewatch.sources.log import stream_log_table
from spikewatch.sources.tables import read_table
from spikewatch.operators import messages as G
from spikewatch.streaming import detector as D
from spikewatch.streaming.all_stream import read_final_counts, read_joined, start_counter, start_joiner, start_statistician
from spikewatch.streaming.topics import FolderTopic, start_publisher


def stored_baseline_loader(folder: str):
    """Loader of the stored baseline rows, read afresh on every call."""

    def load(spark: SparkSession) -> DataFrame:
        return read_table(spark, folder, "word_baselines")

    return load


def latest_stored(rows: DataFrame) -> DataFrame:
    """The latest stored baseline row per word."""
    return B.pick_stored_baseline(rows, "latest")


def subscription_loader(folder: str):
    def load(spark: SparkSession) -> DataFrame:
        return read_table(spark, folder, "keywords")

    return load


def run_detector(spark: SparkSession, folder: str, run: str, with_alerts: bool = False) -> dict[str, str]:
    """Run the archive writer and the detector over the whole ``post_log`` and return the
    output folders."""
    paths = {
        "archive": f"{run}/archive",
        "rejects": f"{run}/rejects",
        "scored": f"{run}/scored",
        "alerts": f"{run}/alerts",
    }
    source = stream_log_table(spark, folder, "post_log")
    archive = D.start_archive(
        source, paths["archive"], paths["rejects"], f"{run}/checkpoints/archive", available_now=True
    )
    detector = D.start_detector(
        source,
        stored_baseline_loader(folder),
        paths["scored"],
        f"{run}/checkpoints/detector",
        load_subscriptions=subscription_loader(folder) if with_alerts else None,
        alerts_path=paths["alerts"] if with_alerts else None,
        available_now=True,
        pick_baseline=latest_stored,
    )
    archive.awaitTermination()
    detector.awaitTermination()
    return paths


def stream_spike_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the post log: archive accepted posts, count words per 15-minute window and
    flag each window against the latest stored baseline; returns the final scored rows."""
    paths = run_detector(spark, folder, scratch_folder(spark, "detector"))
    return D.final_scores(spark, paths["scored"])


def keyword_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The detector's windows for every active keyword subscription, with counts and
    flags, as the stream last reported them."""
    paths = run_detector(spark, folder, scratch_folder(spark, "keyword-alerts"), with_alerts=True)
    return D.final_alerts(spark, paths["alerts"])


def window_counts_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish running 15-minute word counts with ids as keyed JSON messages, in update
    mode with a checkpoint; returns the last message per word and window, decoded."""
    run = scratch_folder(spark, "publish")
    topic = FolderTopic(f"{run}/word_counts", "word_counts")
    counts = D.window_counts_stream(stream_log_table(spark, folder, "post_log"), with_ids=True)
    start_publisher(G.encode_counts(counts), topic, f"{run}/checkpoints/publish", available_now=True).awaitTermination()
    return read_final_counts(spark, topic)


def all_stream_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and word statistics through two topics, joined by a stream-stream interval
    join (stats ending within 30 minutes before each window's end)."""
    run = scratch_folder(spark, "all-stream")
    counts_topic = FolderTopic(f"{run}/word_counts", "word_counts")
    stats_topic = FolderTopic(f"{run}/word_stats", "word_stats")
    start_counter(
        stream_log_table(spark, folder, "post_log"), counts_topic, f"{run}/checkpoints/counter", available_now=True
    ).awaitTermination()
    start_statistician(
        spark, counts_topic, stats_topic, f"{run}/checkpoints/statistician", available_now=True
    ).awaitTermination()
    start_joiner(
        spark, counts_topic, stats_topic, f"{run}/joined", f"{run}/checkpoints/joiner", available_now=True
    ).awaitTermination()
    return read_joined(spark, f"{run}/joined")


def archive_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every accepted post of the log by event date through the streaming
    writer; returns what it wrote (``ingest_date``, ``value``, event ``date``)."""
    run = scratch_folder(spark, "archive")
    source = stream_log_table(spark, folder, "post_log")
    D.start_archive(
        source, f"{run}/archive", f"{run}/rejects", f"{run}/checkpoints/archive", available_now=True
    ).awaitTermination()
    return spark.read.parquet(f"{run}/archive").select("ingest_date", "value", "date")
