"""Mention counts: per day, per event-time window, and series for watched keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.timekeys import date_parts, utc_date, windows_per_day


def daily_mentions(tokens: DataFrame) -> DataFrame:
    """``date, word, mentions``: posts mentioning each word per UTC day.

    Token rows without a post id or date are not counted. Counting rows (not collecting
    ids) keeps the aggregation state constant-size, so hot words are combined map-side
    before the shuffle.
    """
    return (
        tokens.where(F.col("post_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("date", "word")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def window_mentions(
    tokens: DataFrame,
    window_minutes: int = 15,
    with_ids: bool = False,
    with_date_parts: bool = True,
    watermark_minutes: int | None = None,
) -> DataFrame:
    """``word, window_start, window_end, mentions`` over epoch-aligned tumbling windows.

    ``end_year``, ``end_month`` and ``end_day`` label a window by its end, so the last
    window of a day carries the next day. ``with_ids`` adds the sorted list of post ids
    behind each count; it is opt-in because the list grows with the window's traffic.
    On a stream, ``watermark_minutes`` bounds how late a post may arrive; windows the
    watermark has passed are dropped from state.
    """
    windows_per_day(window_minutes)
    rows = tokens.where(F.col("post_id").isNotNull() & F.col("event_time").isNotNull())
    if watermark_minutes is not None:
        rows = rows.withWatermark("event_time", f"{watermark_minutes} minutes")
    aggs = [F.count(F.lit(1)).alias("mentions")]
    if with_ids:
        aggs.append(F.collect_list("post_id").alias("ids"))
    counted = rows.groupBy("word", F.window("event_time", f"{window_minutes} minutes").alias("w")).agg(*aggs)
    columns = [
        "word",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    ]
    if with_ids:
        columns.append(F.array_sort("ids").alias("ids"))
    columns.append("mentions")
    if with_date_parts:
        columns.extend(date_parts("end", F.col("w.end")))
    return counted.select(*columns)


def daily_from_windows(window_counts: DataFrame) -> DataFrame:
    """``date, word, mentions`` summed from window counts.

    Windows divide a day, so every window lies inside one UTC date and the sum equals
    :func:`daily_mentions` over the same token rows; summing the (much smaller) window
    counts avoids aggregating the token rows a second time.
    """
    return window_counts.groupBy(utc_date(F.col("window_start")).alias("date"), "word").agg(
        F.sum("mentions").alias("mentions")
    )


def keyword_series(
    counts: DataFrame,
    subscriptions: DataFrame,
    start_col: str = "series_start",
    end_col: str = "series_end",
    window_minutes: int = 15,
) -> DataFrame:
    """Gap-free window series per subscription, with 0 where the keyword was absent.

    ``subscriptions`` holds ``keyword`` plus any labels (such as ``brand``) and the
    series bounds ``[series_start, series_end)`` as timestamps on window boundaries.
    Each subscription's windows are generated with ``sequence`` (the work grows with the
    requested span, not with the data) and left-joined to ``counts`` on the exact word
    and window start.
    """
    step = F.expr(f"INTERVAL {window_minutes} MINUTES")
    start, end = F.col(start_col), F.col(end_col)
    labels = [c for c in subscriptions.columns if c not in (start_col, end_col)]
    starts = F.when(end > start, F.sequence(start, end - step, step))
    grid = subscriptions.select(*labels, F.explode(starts).alias("window_start"))
    found = counts.select(F.col("word").alias("keyword"), "window_start", "mentions")
    return grid.join(found, ["keyword", "window_start"], "left").select(
        *labels,
        "window_start",
        F.coalesce(F.col("mentions"), F.lit(0)).cast("bigint").alias("mentions"),
    )
