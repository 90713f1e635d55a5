"""A per-word forecast of window counts from macro trend and time-of-day seasonality.

For each word, daily counts over the history (zeros included) are fitted with a least
squares line in the day index, and the word's mentions are spread over the 96 slots of
a day by its smoothed share of mentions per slot. A window's expected count is the
trend's value for its day times its slot share; its spread combines Poisson noise with
the trend's residual deviation. All fits are closed-form sums per word, computed with
ordinary aggregations, so no word's history is ever gathered in one place.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.timekeys import minute_of_day, utc_date, windows_per_day


def fit_trend_season(
    tokens: DataFrame,
    first_day: date,
    days: int,
    window_minutes: int = 15,
    smoothing: float = 0.5,
) -> tuple[DataFrame, DataFrame]:
    """``(trend, season)`` from token rows (``post_id, event_time, date, word``).

    trend: ``word, intercept, slope, resid_std`` of daily counts against the day index
    (0 for ``first_day``) over ``days`` days. season: ``word, slot, share``.
    """
    slots = windows_per_day(window_minutes)
    rows = tokens.where(F.col("post_id").isNotNull() & F.col("event_time").isNotNull())
    x = F.datediff(F.col("date"), F.lit(first_day)).cast("double")
    daily = rows.groupBy("word", "date").agg(F.count(F.lit(1)).cast("double").alias("y")).withColumn("x", x)
    n = float(days)
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sums = daily.groupBy("word").agg(
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("y") * F.col("y")).alias("syy")
    )
    denom = n * sxx - sx * sx
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    trend = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.lit(sx)) / F.lit(n))
    residual = F.col("syy") - F.col("intercept") * F.col("sy") - F.col("slope") * F.col("sxy")
    trend = trend.select(
        "word",
        "intercept",
        "slope",
        F.sqrt(F.greatest(residual, F.lit(0.0)) / F.lit(max(n - 2, 1.0))).alias("resid_std"),
        "sy",
    )
    per_slot = rows.groupBy(
        "word", (minute_of_day("event_time") / F.lit(window_minutes)).cast("int").alias("slot")
    ).agg(F.count(F.lit(1)).alias("c"))
    season = per_slot.join(trend.select("word", "sy"), "word").select(
        "word",
        "slot",
        ((F.col("c") + F.lit(smoothing)) / (F.col("sy") + F.lit(smoothing * slots))).alias("share"),
    )
    return trend.drop("sy"), season


def forecast_windows(
    counts: DataFrame,
    trend: DataFrame,
    season: DataFrame,
    first_day: date,
    window_minutes: int = 15,
    smoothing: float = 0.5,
    multiplier: float = 2.5,
    min_expected: float = 1.0,
) -> DataFrame:
    """Add ``expected_mentions``, ``expected_std`` and ``is_outlier`` to window counts.

    Words without history expect 0 and never flag; slots a word never used get the
    smoothed floor share.
    """
    slots = windows_per_day(window_minutes)
    withkeys = counts.withColumn("slot", (minute_of_day("window_start") / F.lit(window_minutes)).cast("int")).withColumn(
        "x", F.datediff(utc_date("window_start"), F.lit(first_day)).cast("double")
    )
    joined = withkeys.join(trend, "word", "left").join(season, ["word", "slot"], "left")
    floor_share = F.lit(smoothing) / (F.lit(smoothing * slots) + F.lit(1.0))
    share = F.coalesce(F.col("share"), F.when(F.col("intercept").isNotNull(), floor_share), F.lit(0.0))
    daily = F.greatest(F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.lit(0.0)), F.lit(0.0))
    expected = daily * share
    spread = F.sqrt(expected + F.pow(F.coalesce(F.col("resid_std"), F.lit(0.0)) * share, 2))
    flag = F.when(
        (F.col("mentions") >= expected + F.lit(multiplier) * spread) & (expected >= F.lit(min_expected)), 1
    ).otherwise(0)
    return joined.select(
        *counts.columns,
        expected.alias("expected_mentions"),
        spread.alias("expected_std"),
        flag.alias("is_outlier"),
    )
