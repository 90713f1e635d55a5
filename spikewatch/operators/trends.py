"""How daily totals change from one stretch of days to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_change(totals: DataFrame, keys: list[str], days: int = 7) -> DataFrame:
    """Sums over the latest ``days`` calendar days and the ``days`` before them, wherever they change.

    ``totals`` holds ``date``, ``total`` and ``keys``. Each total enters the latest sum on its date,
    moves to the earlier one ``days`` later and leaves that after as many again. Added up, these
    changes give ``this_week`` and ``last_week`` from ``since`` up to but not including ``until``,
    also for days on which a key has no total. Stretches with both sums empty at the end are left out.
    """
    moves = F.array(
        F.struct(F.lit(0).alias("after"), F.col("total").alias("this"), F.lit(0).cast("bigint").alias("last")),
        F.struct(F.lit(days).alias("after"), (-F.col("total")).alias("this"), F.col("total").alias("last")),
        F.struct(F.lit(2 * days).alias("after"), F.lit(0).cast("bigint").alias("this"), (-F.col("total")).alias("last")),
    )
    changes = totals.select(*keys, "date", F.explode(moves).alias("move")).groupBy(
        *keys, F.date_add("date", F.col("move.after")).alias("since")
    ).agg(F.sum("move.this").alias("this"), F.sum("move.last").alias("last"))
    by_day = Window.partitionBy(*keys).orderBy("since")
    return changes.select(
        *keys,
        "since",
        F.lead("since").over(by_day).alias("until"),
        F.sum("this").over(by_day).alias("this_week"),
        F.sum("last").over(by_day).alias("last_week"),
    ).where("until IS NOT NULL")


def top_gains(totals: DataFrame, dates: DataFrame, group: str, name: str, k: int = 10, days: int = 7) -> DataFrame:
    """For each of ``dates`` and each ``group``, the ``k`` names that gained most over the ``days`` before.

    Returns ``date``, ``group``, ``name``, ``this_week``, ``last_week``, ``gain`` and ``rank``. Only gains
    above zero count, and everyone tied at the last place stays.
    """
    growing = weekly_change(totals, [group, name], days).withColumn("gain", F.col("this_week") - F.col("last_week")).where("gain > 0")
    daily = growing.withColumn("date", F.explode(F.sequence("since", F.date_sub("until", 1)))).join(dates, "date", "left_semi")
    best = Window.partitionBy("date", group).orderBy(F.col("gain").desc())
    return daily.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k).select(
        "date", group, name, "this_week", "last_week", "gain", "rank"
    )


def newcomers(counts: DataFrame, first_day: str, k: int = 10, days: int = 7) -> DataFrame:
    """For each date, the ``k`` most used words that first appeared within the latest ``days`` days.

    ``counts`` holds ``date``, ``word``, ``posts`` and ``authors``. Dates before ``first_day``, when every
    word still looks new, are left out. Everyone tied at the last place stays.
    """
    own = Window.partitionBy("word")
    fresh = counts.withColumn("first_date", F.min("date").over(own)).where(
        (F.col("date") >= F.lit(first_day).cast("date")) & (F.datediff("date", "first_date") < days)
    )
    most = Window.partitionBy("date").orderBy(F.col("posts").desc())
    return fresh.withColumn("rank", F.rank().over(most)).where(F.col("rank") <= k).select(
        "date", "word", "first_date", "posts", "authors", "rank"
    )
