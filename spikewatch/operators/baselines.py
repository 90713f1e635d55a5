"""Per-word baselines: what a normal 15-minute window looks like for each word.

A baseline row holds ``avg_mentions`` and ``std_mentions``, the mean and sample
deviation of a word's recent daily mention counts, rescaled from a day to one window.
Daily counts are already aggregated, so every window here partitions by word over at
most one row per day: no partition grows with post volume.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.timekeys import minute_of_day, windows_per_day

BASELINE_COLUMNS = ["date", "word", "avg_mentions", "std_mentions"]


def _scaled(mean: Column, std: Column, window_minutes: int, std_scaling: str) -> list[Column]:
    per_day = windows_per_day(window_minutes)
    if std_scaling == "linear":
        std_divisor = float(per_day)
    elif std_scaling == "sqrt":
        std_divisor = math.sqrt(per_day)
    else:
        raise ValueError("std_scaling is 'linear' or 'sqrt'")
    return [
        (mean / F.lit(float(per_day))).alias("avg_mentions"),
        F.coalesce(std / F.lit(std_divisor), F.lit(0.0)).alias("std_mentions"),
    ]


def rolling_baselines(
    daily: DataFrame,
    frame_rows: int = 7,
    window_minutes: int = 15,
    std_scaling: str = "linear",
    count_col: str = "mentions",
) -> DataFrame:
    """Mean and sample deviation over each word's current and ``frame_rows - 1`` preceding
    rows by date, divided by the windows per day (deviation by its square root with
    ``std_scaling='sqrt'``). Rows, not days: gaps between dates change nothing. A
    one-row frame has deviation 0."""
    w = Window.partitionBy("word").orderBy("date").rowsBetween(-(frame_rows - 1), 0)
    x = F.col(count_col).cast("double")
    return daily.select(
        "date",
        "word",
        *_scaled(F.avg(x).over(w), F.stddev_samp(x).over(w), window_minutes, std_scaling),
    )


def calendar_baselines(
    daily: DataFrame,
    frame_days: int = 7,
    window_minutes: int = 15,
    std_scaling: str = "linear",
    count_col: str = "mentions",
) -> DataFrame:
    """As :func:`rolling_baselines`, but the frame is the rows dated within the last
    ``frame_days`` calendar days (inclusive); absent days are not zeros."""
    w = (
        Window.partitionBy("word")
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-(frame_days - 1), 0)
    )
    x = F.col(count_col).cast("double")
    return daily.select(
        "date",
        "word",
        *_scaled(F.avg(x).over(w), F.stddev_samp(x).over(w), window_minutes, std_scaling),
    )


def clean_stored_counts(stored: DataFrame) -> DataFrame:
    """Stored daily counts (``date, word, total_mentions, load_id``) to ``date, word, mentions``.

    Rows missing a date, word or count are dropped; a load replayed several times keeps
    its largest count per (date, word); counts of different loads add up.
    """
    valid = stored.where(
        F.col("date").isNotNull() & F.col("word").isNotNull() & F.col("total_mentions").isNotNull()
    )
    per_load = valid.groupBy("date", "word", "load_id").agg(
        F.max("total_mentions").cast("bigint").alias("mentions")
    )
    return per_load.groupBy("date", "word").agg(F.sum("mentions").alias("mentions"))


def pick_one_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order``. Spark plans this as a window group limit,
    so each task keeps only its best row per key before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def pick_stored_baseline(
    stored: DataFrame,
    pick: str = "latest",
    cutoff: date | str | None = None,
) -> DataFrame:
    """One stored baseline row per word: ``date, word, avg_mentions, std_mentions``.

    ``latest`` takes the greatest date (on or before ``cutoff`` when given), ``earliest``
    the smallest; ties go to the latest ``computed_at``, then the larger mean, then the
    larger deviation. Missing values become 0.
    """
    rows = stored.where(F.col("date").isNotNull() & F.col("word").isNotNull())
    if cutoff is not None:
        rows = rows.where(F.col("date") <= F.lit(cutoff).cast("date"))
    if pick == "latest":
        first = F.col("date").desc()
    elif pick == "earliest":
        first = F.col("date").asc()
    else:
        raise ValueError("pick is 'latest' or 'earliest'")
    chosen = pick_one_per_key(
        rows,
        ["word"],
        [
            first,
            F.col("computed_at").desc_nulls_last(),
            F.col("avg_mentions").desc_nulls_last(),
            F.col("std_mentions").desc_nulls_last(),
        ],
    )
    return chosen.select(
        "date",
        "word",
        F.coalesce(F.col("avg_mentions"), F.lit(0.0)).alias("avg_mentions"),
        F.coalesce(F.col("std_mentions"), F.lit(0.0)).alias("std_mentions"),
    )


def latest_before(baselines: DataFrame, before: date | str | Column) -> DataFrame:
    """Per word, the baseline row with the greatest date strictly before ``before``."""
    limit = before if isinstance(before, Column) else F.lit(before).cast("date")
    rows = baselines.where(F.col("date") < limit)
    return pick_one_per_key(rows, ["word"], [F.col("date").desc()]).select(*BASELINE_COLUMNS)


def previous_baselines(baselines: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``word`` and ``date`` of ``wanted``, the word's latest baseline dated strictly before.

    Returns ``word``, ``date``, ``baseline_date``, ``avg_mentions`` and ``std_mentions``, null where there is
    none. Both tables are laid on one time line per word, which has at most two rows a day.
    """
    own = F.struct(F.col("date").alias("baseline_date"), "avg_mentions", "std_mentions").alias("baseline")
    dated = baselines.select("word", "date", own)
    asked = wanted.select("word", "date").distinct()
    line = dated.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy("word").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    found = line.withColumn("baseline", F.max("baseline").over(earlier)).where("asked")
    return found.select("word", "date", "baseline.*")


def latest_per_word(baselines: DataFrame) -> DataFrame:
    """Per word, the baseline row with the greatest date."""
    return pick_one_per_key(baselines, ["word"], [F.col("date").desc()]).select(*BASELINE_COLUMNS)


def seasonal_slot_baselines(tokens: DataFrame, slot_minutes: int = 15, days: int | None = None) -> DataFrame:
    """``word, slot, mentions_total, avg_mentions, std_mentions`` per time-of-day slot.

    For every (word, slot) the count on each of the ``days`` calendar days of history
    (zero when absent) gives a mean and sample deviation. Only days with mentions are
    materialised; the zeros enter through the closed-form sums. ``days`` defaults to the
    span from the first to the last date of ``tokens``.
    """
    windows_per_day(slot_minutes)
    rows = tokens.where(F.col("post_id").isNotNull() & F.col("event_time").isNotNull())
    if days is None:
        span = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        days = 0 if span["lo"] is None else (span["hi"] - span["lo"]).days + 1
    per_day = rows.groupBy(
        "word",
        (minute_of_day("event_time") / F.lit(slot_minutes)).cast("int").alias("slot"),
        "date",
    ).agg(F.count(F.lit(1)).alias("x"))
    n = F.lit(float(max(days, 1)))
    sums = per_day.groupBy("word", "slot").agg(
        F.sum("x").alias("mentions_total"),
        F.sum(F.col("x").cast("double") * F.col("x")).alias("sum_sq"),
    )
    mean = F.col("mentions_total") / n
    variance = (F.col("sum_sq") - F.col("mentions_total") * mean) / F.lit(float(max(days - 1, 1)))
    std = F.sqrt(F.greatest(variance, F.lit(0.0))) if days > 1 else F.lit(0.0)
    return sums.select(
        "word",
        "slot",
        F.col("mentions_total").cast("bigint").alias("mentions_total"),
        mean.alias("avg_mentions"),
        std.alias("std_mentions"),
    )


def lifetime_stats(window_counts: DataFrame) -> DataFrame:
    """``word, latest_endtime, avg_mentions, std_mentions`` over all of a word's windows
    (no rescaling; deviation null for a single window)."""
    return window_counts.groupBy("word").agg(
        F.max("window_end").alias("latest_endtime"),
        F.avg("mentions").alias("avg_mentions"),
        F.stddev_samp("mentions").alias("std_mentions"),
    )


def moving_average(window_counts: DataFrame, preceding: int = 2, following: int = 1) -> DataFrame:
    """``word, window_end, mentions, rolling_average``: mean over the row, ``preceding``
    rows before and ``following`` rows after it, per word by window end."""
    w = Window.partitionBy("word").orderBy("window_end").rowsBetween(-preceding, following)
    return window_counts.select(
        "word", "window_end", "mentions", F.avg("mentions").over(w).alias("rolling_average")
    )
