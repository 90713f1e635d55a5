"""Engagement rollups: daily totals per challenge, author, music track or musician."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.timekeys import epoch_date
from spikewatch.operators.posts import engagement


def daily_engagement(
    flat: DataFrame, key: str, out_key: str | None = None, skip_undated: bool = True
) -> DataFrame:
    """``date, <key>, total_engagement`` from flat posts.

    Posts without a date are skipped unless ``skip_undated`` is false, when they form
    a null-date group. Null keys form their own group; null engagements are skipped and
    an all-null group totals null. Sums combine map-side, so a hot key costs no more
    than a cold one.
    """
    out_key = out_key or key
    rows = flat.where(F.col("date").isNotNull()) if skip_undated else flat
    return (
        rows.groupBy("date", F.col(key).alias(out_key))
        .agg(F.sum("engagement_count").cast("bigint").alias("total_engagement"))
    )


def challenge_engagement_exploded(archive: DataFrame, post: str = "value") -> DataFrame:
    """``date, challenge_name, total_engagement`` with each post counted once toward every
    distinct challenge it carries; posts without challenges count nowhere."""
    v = F.col(post)
    item = v.getField("itemInfos")
    names = F.array_distinct(
        F.filter(v.getField("challengeInfoList").getField("challengeName"), lambda x: x.isNotNull())
    )
    rows = archive.where(v.isNotNull()).select(
        epoch_date(v.getField("time_stamp")).alias("date"),
        engagement(item.getField("commentCount"), item.getField("diggCount"), item.getField("shareCount")).alias(
            "engagement_count"
        ),
        F.explode(names).alias("challenge_name"),
    )
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy("date", "challenge_name")
        .agg(F.sum("engagement_count").cast("bigint").alias("total_engagement"))
    )


def top_per_day(rollup: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rows ranked within their date by total (descending), keeping ranks ``<= k``.

    Ties at the cut are all kept. Spark applies the rank limit per task before the
    shuffle (window group limit), so a day with millions of keys ships only its local
    top rows.
    """
    rows = rollup.where(F.col(key).isNotNull() & F.col("total_engagement").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("total_engagement").desc())
    return rows.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def leaderboard(rollup: DataFrame, key: str) -> DataFrame:
    """Rollup rows sorted for presentation: highest total first, then date and key.

    A distributed range sort; use it for the final report only, since table writes do
    not keep row order.
    """
    return rollup.orderBy(F.col("total_engagement").desc_nulls_last(), "date", key)
