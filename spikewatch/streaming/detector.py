"""The streaming spike detector and the raw archive writer.

Two independent queries read the same message stream:

* the archive writer appends every accepted post, partitioned by event date, to a
  Parquet folder through the exactly-once file sink, and quarantines rejected messages
  with their partition and offset;
* the detector counts word mentions per event-time window under a watermark, in update
  mode, and scores each micro-batch's changed windows against the stored baselines,
  which are re-read every micro-batch so a baseline refresh takes effect without a
  restart. Scored rows are written per batch id (see :mod:`spikewatch.streaming.sinks`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.schema import POST_TOKENS_SCHEMA
from spikewatch.functions.timekeys import epoch_date, utc_date
from spikewatch.operators import mentions as M
from spikewatch.operators import posts as P
from spikewatch.operators import spikes as S
from spikewatch.session import shuffle_partitions
from spikewatch.streaming.sinks import last_per_key, read_batches, write_batch

SCORED_COLUMNS = [
    "word",
    "window_start",
    "window_end",
    "mentions",
    "end_year",
    "end_month",
    "end_day",
    "avg_mentions",
    "std_mentions",
    "is_outlier",
]
ALERT_COLUMNS = ["brand", "keyword", "window_start", "window_end", "mentions", "is_outlier"]


@dataclass(frozen=True)
class DetectorSettings:
    window_minutes: int = 15
    watermark_minutes: int = 15
    multiplier: float = 2.5
    min_avg: float = 1.0
    # Parts that the window counts are kept in; None: as many as the session's shuffles have. Every micro-batch
    # runs a task and commits a file for each part, so frequent small ones need no more parts than cores.
    state_partitions: int | None = None


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_archive(
    log_stream: DataFrame,
    archive_path: str,
    rejects_path: str,
    checkpoint: str,
    settings: DetectorSettings = DetectorSettings(),
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Archive accepted posts (``ingest_date, value`` by event ``date``) and quarantine
    rejected messages (``kafka_partition, kafka_offset, kafka_ts, value, reason``)."""
    payloads = P.read_payloads(log_stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        posts = P.parse_posts(batch, keep=["kafka_ts"]).select(
            utc_date("kafka_ts").alias("ingest_date"),
            "value",
            epoch_date(F.col("value.time_stamp")).alias("date"),
        )
        # Each micro-batch writes its own batch_id folders below the event days, and the
        # dynamic overwrite replaces only those: other batches' rows of the same day stay,
        # and a replayed batch rewrites its rows instead of adding them twice.
        (
            posts.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .partitionBy("date", "batch_id")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(archive_path)
        )
        rejects = batch.where(~F.col("accepted")).select(
            "kafka_partition", "kafka_offset", "kafka_ts", "value", F.col("error").alias("reason")
        )
        write_batch(rejects, rejects_path, batch_id)
        batch.unpersist()

    writer = payloads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def window_counts_stream(
    log_stream: DataFrame, settings: DetectorSettings = DetectorSettings(), with_ids: bool = False
) -> DataFrame:
    """Running word counts per event-time window of a message stream (update mode)."""
    posts = P.parse_posts(P.read_payloads(log_stream), POST_TOKENS_SCHEMA)
    tokens = P.post_tokens(posts)
    return M.window_mentions(
        tokens,
        settings.window_minutes,
        with_ids=with_ids,
        with_date_parts=True,
        watermark_minutes=settings.watermark_minutes,
    )


def score_batch(
    counts: DataFrame,
    baselines: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
    pick: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Score one micro-batch of window counts against the baselines of its words.

    ``baselines`` holds candidate rows keyed by ``word``, with their ``date``; ``pick`` reduces them to one row
    per word (omit it when they already are). The candidates are cut down to the
    micro-batch's words before the pick, which then ranks only those rows.
    """
    words = counts.select("word").distinct()
    baselines = baselines.join(words, "word", "left_semi")
    if pick is not None:
        baselines = pick(baselines)
    dated = baselines.withColumnRenamed("date", "baseline_date")
    scored = S.score_windows(
        counts, dated, multiplier=settings.multiplier, min_avg=settings.min_avg, keep=("baseline_date",)
    )
    return scored.select(*SCORED_COLUMNS, "baseline_date")


def start_detector(
    log_stream: DataFrame,
    load_baselines: Callable[[SparkSession], DataFrame],
    scored_path: str,
    checkpoint: str,
    settings: DetectorSettings = DetectorSettings(),
    load_subscriptions: Callable[[SparkSession], DataFrame] | None = None,
    alerts_path: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    pick_baseline: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the detector. ``load_baselines`` is called every micro-batch (an empty table
    is fine) and returns baseline rows keyed by word; ``pick_baseline`` reduces them to
    one row per word after they are narrowed to the batch's words. With
    ``load_subscriptions`` the scored windows of subscribed keywords are also written to
    ``alerts_path``, with the subscriptions re-read every micro-batch."""
    counts = window_counts_stream(log_stream, settings)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        scored = score_batch(batch, load_baselines(spark), settings, pick_baseline).persist()
        write_batch(scored, scored_path, batch_id)
        if load_subscriptions is not None and alerts_path is not None:
            subs = S.active_subscriptions(load_subscriptions(spark))
            write_batch(S.match_subscriptions(subs, scored).select(*ALERT_COLUMNS), alerts_path, batch_id)
        scored.unpersist()
        batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    with shuffle_partitions(log_stream.sparkSession, settings.state_partitions):
        return _trigger(writer, available_now, processing_time).start()


def final_scores(spark: SparkSession, scored_path: str, columns: list[str] = SCORED_COLUMNS) -> DataFrame:
    """The last scored row per (word, window_start) across all micro-batches.

    ``columns`` may include ``baseline_date``, the date of the baseline that the window was scored with."""
    return last_per_key(read_batches(spark, scored_path), ["word", "window_start"]).select(*columns)


def final_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The last alert row per (brand, keyword, window_start)."""
    return last_per_key(read_batches(spark, alerts_path), ["brand", "keyword", "window_start"]).select(*ALERT_COLUMNS)
