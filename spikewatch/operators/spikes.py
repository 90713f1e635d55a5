"""Spike scoring: compare each word window with the word's baseline and flag outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.timekeys import utc_date
from spikewatch.operators.baselines import previous_baselines

SCORE_COLUMNS = ["avg_mentions", "std_mentions", "is_outlier"]


def outlier_flag(
    mentions: Column,
    avg: Column,
    std: Column,
    multiplier: float = 2.5,
    min_avg: float = 1.0,
) -> Column:
    """1 when ``mentions >= avg + multiplier * std`` and ``avg >= min_avg``, else 0.

    One-sided and inclusive. The minimum average keeps rare words, whose deviation is
    tiny, from flagging on a single mention.
    """
    threshold = avg + F.lit(multiplier) * std
    return F.when((mentions >= threshold) & (avg >= F.lit(min_avg)), 1).otherwise(0)


def score_windows(
    window_counts: DataFrame,
    baselines: DataFrame,
    keys: tuple[str, ...] = ("word",),
    multiplier: float = 2.5,
    min_avg: float = 1.0,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Left-join one baseline row per key to every window, with its ``keep`` columns, and add the flag.

    Windows of words without a baseline keep average and deviation 0 and never flag.
    ``baselines`` must hold at most one row per key. The join is left to Spark: adaptive
    execution broadcasts the baseline side only when its measured size is under the
    broadcast threshold and shuffles both sides on the word otherwise, since a vocabulary
    has no fixed bound.
    """
    base = baselines.select(*keys, *keep, "avg_mentions", "std_mentions")
    joined = window_counts.join(base, list(keys), "left")
    avg = F.coalesce(F.col("avg_mentions"), F.lit(0.0))
    std = F.coalesce(F.col("std_mentions"), F.lit(0.0))
    return joined.withColumn("avg_mentions", avg).withColumn("std_mentions", std).withColumn(
        "is_outlier", outlier_flag(F.col("mentions"), avg, std, multiplier, min_avg)
    )


def score_by_earlier_days(window_counts: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score every window against its word's latest baseline from before the window's day.

    ``baselines`` has a row for each word and day. ``baseline_date`` tells which one was used; null for none.
    """
    counts = window_counts.withColumn("date", utc_date("window_start"))
    before = previous_baselines(baselines, counts)
    return score_windows(counts, before, keys=("word", "date"), keep=("baseline_date",)).drop("date")


def alerts(scored: DataFrame, multiplier: float = 2.5) -> DataFrame:
    """Only flagged windows, with the threshold each one crossed."""
    return scored.where(F.col("is_outlier") == 1).withColumn(
        "threshold", F.col("avg_mentions") + F.lit(multiplier) * F.col("std_mentions")
    )


def active_subscriptions(keywords: DataFrame) -> DataFrame:
    """Distinct ``(brand, keyword)`` pairs of live subscriptions; keywords match exactly."""
    return keywords.where(F.col("active") == F.lit(True)).select("brand", "keyword").distinct()


def match_subscriptions(subscriptions: DataFrame, rows: DataFrame) -> DataFrame:
    """Join subscriptions to word rows on exact, case-sensitive equality.

    The subscription list is small and fixed per customer base, but its size is not
    assumed: Spark picks the strategy from measured sizes.
    """
    return subscriptions.join(rows.withColumnRenamed("word", "keyword"), "keyword", "inner")
