"""What a windowed count stream emits, batch by batch, and what its watermark drops.

``start_change_log`` records every running total an update-mode count re-sends, keyed
by micro-batch. ``start_late_audit`` runs beside the detector on the same source and
counts, per micro-batch and window, the rows that arrive after the watermark has
closed their window, which the detector drops silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.schema import POST_TOKENS_SCHEMA
from spikewatch.operators import posts as P
from spikewatch.session import shuffle_partitions
from spikewatch.streaming.detector import DetectorSettings, window_counts_stream
from spikewatch.streaming.sinks import read_batches, write_batch

PROGRESS_SCHEMA = T.StructType([T.StructField("max_event_time", T.TimestampType())])


def start_change_log(
    log_stream: DataFrame,
    path: str,
    checkpoint: str,
    settings: DetectorSettings = DetectorSettings(),
    available_now: bool = False,
) -> StreamingQuery:
    """Write each micro-batch's re-sent window totals under its batch id."""
    counts = window_counts_stream(log_stream, settings).select("word", "window_start", "window_end", "mentions")
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    with shuffle_partitions(log_stream.sparkSession, settings.state_partitions):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path).select("batch_id", "word", "window_start", "window_end", "mentions")


def start_late_audit(
    log_stream: DataFrame,
    path: str,
    checkpoint: str,
    settings: DetectorSettings = DetectorSettings(),
    available_now: bool = False,
) -> StreamingQuery:
    """Count, per micro-batch and window, the token rows whose window the watermark had
    already closed when they arrived.

    Spark filters late rows with the watermark the previous micro-batch used, which is
    the largest event time seen up to two micro-batches back minus the delay; the audit
    applies the same rule. The largest event time of each batch is kept in a
    one-row-per-batch table beside the output, so the audit itself is stateless and
    survives restarts.
    """
    posts = P.parse_posts(P.read_payloads(log_stream), POST_TOKENS_SCHEMA)
    tokens = P.post_tokens(posts).where(F.col("post_id").isNotNull() & F.col("event_time").isNotNull())
    progress = f"{path.rstrip('/')}_progress"

    def audit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            earlier = read_batches(spark, progress).where(F.col("batch_id") < batch_id - 1)
            seen = earlier.agg(F.max("max_event_time").alias("m")).first()["m"]
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            seen = None
        windows = batch.select(
            F.window("event_time", f"{settings.window_minutes} minutes").alias("w")
        )
        if seen is None:
            late = windows.where(F.lit(False))
        else:
            watermark = F.lit(seen) - F.make_dt_interval(mins=F.lit(settings.watermark_minutes))
            late = windows.where(F.col("w.end") <= watermark)
        counted = late.groupBy("w").agg(F.count(F.lit(1)).alias("dropped_rows")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "dropped_rows"
        )
        write_batch(counted, path, batch_id)
        top = batch.agg(F.max("event_time").alias("m")).first()["m"]
        write_batch(spark.createDataFrame([(top,)], PROGRESS_SCHEMA), progress, batch_id)
        batch.unpersist()

    writer = tokens.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_late_audit(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path).select("batch_id", "window_start", "window_end", "dropped_rows")
