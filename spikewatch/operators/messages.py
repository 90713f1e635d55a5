"""Keyed JSON messages between stages: window counts and word statistics.

Keys are the word as UTF-8 bytes; values are JSON with ISO-8601 UTC times, so any
consumer can read them. Encoding then decoding returns the original rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.payload import is_json_object
from spikewatch.functions.schema import COUNTS_MESSAGE_SCHEMA, STATS_MESSAGE_SCHEMA
from spikewatch.functions.timekeys import utc_date
from spikewatch.operators.baselines import pick_one_per_key

def iso_utc(ts: Column) -> Column:
    """Timestamp to ISO-8601 text in UTC, e.g. ``2026-11-29T00:15:00.000Z``."""
    wall_clock = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(wall_clock, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def parse_iso(text: Column) -> Column:
    """ISO-8601 date-time text (zone ``Z`` or an offset) to a timestamp; null when the
    text is not shaped like one (a bare number, say) or cannot be read."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def encode_counts(window_counts: DataFrame) -> DataFrame:
    """``key, value`` per word window: ``{"window": {"start", "end"}, "ids", "TotalMentions"}``."""
    return window_counts.select(
        F.encode(F.col("word"), "UTF-8").alias("key"),
        F.to_json(
            F.struct(
                F.struct(iso_utc(F.col("window_start")).alias("start"), iso_utc(F.col("window_end")).alias("end")).alias(
                    "window"
                ),
                F.col("ids"),
                F.col("mentions").alias("TotalMentions"),
            )
        ).alias("value"),
    )


def encode_stats(stats: DataFrame) -> DataFrame:
    """``key, value`` per word: ``{"latest_endtime", "avg_mentions", "std_mentions"}``.

    Null numbers are written as JSON null."""
    return stats.select(
        F.encode(F.col("word"), "UTF-8").alias("key"),
        F.to_json(
            F.struct(
                iso_utc(F.col("latest_endtime")).alias("latest_endtime"),
                F.col("avg_mentions"),
                F.col("std_mentions"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("value"),
    )


def _decoded(messages: DataFrame, topic: str | None) -> DataFrame:
    rows = messages if topic is None else messages.where(F.col("topic") == topic)
    text = F.make_valid_utf8(F.col("value").cast("string"))
    key = F.make_valid_utf8(F.col("key").cast("string"))
    return rows.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "*", key.alias("_word"), text.alias("_text")
    ).where(is_json_object(F.col("_text")))


def decode_counts(messages: DataFrame, topic: str | None = "word_counts") -> DataFrame:
    """Window-count messages back to ``kafka_partition, kafka_offset, word, window_start,
    window_end, ids, mentions, end_year, end_month`` (plus ``kafka_ts``)."""
    body = F.from_json(F.col("_text"), COUNTS_MESSAGE_SCHEMA)
    rows = _decoded(messages, topic).select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        F.col("_word").alias("word"),
        body.alias("m"),
    )
    end = parse_iso(F.col("m.window.end"))
    return rows.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "word",
        parse_iso(F.col("m.window.start")).alias("window_start"),
        end.alias("window_end"),
        F.col("m.ids").alias("ids"),
        F.col("m.TotalMentions").alias("mentions"),
        F.year(utc_date(end)).alias("end_year"),
        F.month(utc_date(end)).alias("end_month"),
    )


def decode_stats(messages: DataFrame, topic: str | None = "word_stats") -> DataFrame:
    """Word-stats messages to ``kafka_partition, kafka_offset, word, latest_endtime,
    avg_mentions, std_mentions`` (plus ``kafka_ts``)."""
    body = F.from_json(F.col("_text"), STATS_MESSAGE_SCHEMA)
    rows = _decoded(messages, topic).select(
        "kafka_partition", "kafka_offset", "kafka_ts", F.col("_word").alias("word"), body.alias("m")
    )
    return rows.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "word",
        parse_iso(F.col("m.latest_endtime")).alias("latest_endtime"),
        F.col("m.avg_mentions").alias("avg_mentions"),
        F.col("m.std_mentions").alias("std_mentions"),
    )


def latest_counts(decoded: DataFrame) -> DataFrame:
    """Final running total per (word, window_start): the last message by arrival time,
    ties to the larger count, then the later partition and offset."""
    rows = decoded.where(F.col("word").isNotNull() & F.col("window_start").isNotNull())
    chosen = pick_one_per_key(
        rows,
        ["word", "window_start"],
        [
            F.col("kafka_ts").desc_nulls_last(),
            F.col("mentions").desc_nulls_last(),
            F.col("kafka_partition").desc(),
            F.col("kafka_offset").desc(),
        ],
    )
    return chosen.select("word", "window_start", "window_end", "ids", "mentions")


def interval_join_stats(
    counts: DataFrame, stats: DataFrame, lookback_minutes: int = 30
) -> DataFrame:
    """Left join of window counts to word stats whose ``latest_endtime`` lies in
    ``[window_end - lookback, window_end]`` for the same word.

    A word's windows and stats are not paired wholesale: stats are keyed by the
    ``lookback``-long time bucket of their end time, and each window looks only in the two
    buckets its range can touch, so the join is an equi-join on (word, bucket) and each
    window meets only the stats near it. Windows with no match appear once with nulls.
    """
    span = lookback_minutes * 60
    right = stats.select(
        F.col("word").alias("_sword"),
        F.floor(F.unix_seconds("latest_endtime") / F.lit(span)).alias("_bucket"),
        "latest_endtime",
        "avg_mentions",
        "std_mentions",
    )
    end_bucket = F.floor(F.unix_seconds("window_end") / F.lit(span))
    left = counts.select(
        "word", "window_start", "window_end", "mentions",
        F.explode(F.array(end_bucket - 1, end_bucket)).alias("_bucket"),
    )
    cond = (
        (F.col("word") == F.col("_sword"))
        & (left["_bucket"] == right["_bucket"])
        & (F.col("latest_endtime") >= F.col("window_end") - F.expr(f"INTERVAL {lookback_minutes} MINUTES"))
        & (F.col("latest_endtime") <= F.col("window_end"))
    )
    columns = ["word", "window_start", "window_end", "mentions", "latest_endtime", "avg_mentions", "std_mentions"]
    matched = left.join(right, cond, "inner").select(*columns)
    unmatched = counts.join(matched.select("word", "window_start"), ["word", "window_start"], "left_anti")
    return matched.unionByName(
        unmatched.select(
            "word", "window_start", "window_end", "mentions",
            F.lit(None).cast("timestamp").alias("latest_endtime"),
            F.lit(None).cast("double").alias("avg_mentions"),
            F.lit(None).cast("double").alias("std_mentions"),
        )
    )
