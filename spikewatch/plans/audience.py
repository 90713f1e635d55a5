"""Reports on who and what gains attention: trending names, new words, and the reach of a brand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.text import distinct_tokens
from spikewatch.functions.timekeys import epoch_date
from spikewatch.operators import posts as P
from spikewatch.operators import spikes as S
from spikewatch.operators import trends as T
from spikewatch.plans import archive as A
from spikewatch.session import materialize
from spikewatch.sources.tables import read_table


def named_totals(archive: DataFrame) -> DataFrame:
    """``date, kind, name, total``: the daily engagement of every challenge, track and musician.

    One pass over the archive serves all three kinds. A post counts once for each distinct challenge
    it carries; posts without a known engagement add nothing.
    """
    value = F.col("value")
    challenges = F.array_distinct(value["challengeInfoList"]["challengeName"])
    names = F.concat(
        F.transform(F.coalesce(challenges, F.array()), lambda n: F.struct(F.lit("challenge").alias("kind"), n.alias("name"))),
        F.array(
            F.struct(F.lit("track").alias("kind"), value["musicInfos"]["musicId"].alias("name")),
            F.struct(F.lit("musician").alias("kind"), value["musicInfos"]["authorName"].alias("name")),
        ),
    )
    item = value["itemInfos"]
    rows = archive.where(value.isNotNull()).select(
        epoch_date(value["time_stamp"]).alias("date"),
        P.engagement(item["commentCount"], item["diggCount"], item["shareCount"]).alias("engagement"),
        F.inline(names),
    )
    return rows.where("date IS NOT NULL AND name IS NOT NULL").groupBy("date", "kind", "name").agg(
        F.coalesce(F.sum("engagement"), F.lit(0)).cast("bigint").alias("total")
    )


def weekly_trend_leaders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` challenges, tracks and musicians whose engagement grew most from one week to the next.

    The first days, for which two whole weeks are not archived yet, are left out.
    """
    posts = A.archive(spark, folder)
    dates = posts.select(epoch_date("value.time_stamp").alias("date")).where("date IS NOT NULL").distinct()
    # One row for each day.
    dates = materialize(dates)
    first = dates.agg(F.min("date")).first()[0]
    full = dates.where(F.datediff("date", F.lit(first)) >= 13)
    return T.top_gains(named_totals(posts), full, "kind", "name", k)


def emerging_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` most used words that were first seen within the latest week.

    Words are compared without regard to case, Unicode form and white space. Copies of a post count once.
    """
    rows = A.archive(spark, folder).where("value.itemInfos.id IS NOT NULL AND value.time_stamp IS NOT NULL")
    words = P.post_tokens(rows, keep=[F.col("value.authorInfos.userId").alias("author")], normalize=True)
    counts = materialize(
        words.where("date IS NOT NULL").groupBy("date", "word").agg(
            F.count_distinct("post_id").alias("posts"), F.count_distinct("author").alias("authors")
        )
    )
    first = counts.agg(F.min("date")).first()[0]
    return T.newcomers(counts, None if first is None else first + timedelta(days=7), k)


def brand_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and day: posts, authors and engagement of the posts that mention any of its keywords.

    Posts that are equal in every field are copies of one. Only their digests travel, not the posts.
    """
    value = F.col("value")
    item = value["itemInfos"]
    record = F.sha2(F.to_json("value", {"ignoreNullFields": "false"}), 256)
    words = A.archive(spark, folder).where(value.isNotNull()).select(
        epoch_date(value["time_stamp"]).alias("date"),
        value["authorInfos"]["userId"].alias("author"),
        P.engagement(item["commentCount"], item["diggCount"], item["shareCount"]).alias("engagement"),
        record.alias("record"),
        F.explode(distinct_tokens(item["text"])).alias("keyword"),
    ).where("date IS NOT NULL")
    wanted = S.active_subscriptions(read_table(spark, folder, "keywords"))
    posts = words.join(wanted, "keyword").select("brand", "date", "record", "author", "engagement").distinct()
    return posts.groupBy("brand", "date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author").alias("authors"),
        F.sum("engagement").cast("bigint").alias("total_engagement"),
    )


# Engagement of this and the previous week for every day and name, from the daily totals.
WEEKLY_TREND_LEADERS_SQL = f"""
WITH t AS (
  SELECT date, 'challenge' AS kind, challenge_name AS name, total_engagement AS total FROM ({A.CHALLENGE_ENGAGEMENT_EXPLODED_SQL})
  UNION ALL SELECT date, 'track', music_id, total_engagement FROM ({A.MUSIC_ENGAGEMENT_SQL})
  UNION ALL SELECT date, 'musician', musician_name, total_engagement FROM ({A.MUSICIAN_ENGAGEMENT_SQL})
),
d AS (SELECT DISTINCT date FROM ({A.POST_FLATTEN_SQL}) WHERE date IS NOT NULL),
w AS (
  SELECT d.date, kind, name,
         CAST(coalesce(sum(total) FILTER (WHERE t.date > d.date - 7), 0) AS BIGINT) AS this_week,
         CAST(coalesce(sum(total) FILTER (WHERE t.date <= d.date - 7), 0) AS BIGINT) AS last_week
  FROM d JOIN t ON t.date BETWEEN d.date - 13 AND d.date
  WHERE name IS NOT NULL AND d.date >= (SELECT min(date) FROM d) + 13
  GROUP BY ALL
)
SELECT *, this_week - last_week AS gain,
       CAST(rank() OVER (PARTITION BY date, kind ORDER BY this_week - last_week DESC) AS INTEGER) AS rank
FROM w WHERE this_week > last_week
QUALIFY rank <= 10
"""

# Posts of each brand's keywords, copies of a whole record counted once.
BRAND_DAILY_REACH_SQL = """
WITH p AS (
  SELECT DISTINCT value AS v, DATE '1970-01-01' + CAST(floor(floor(value.time_stamp) / 86400) AS INTEGER) AS date
  FROM post_archive WHERE value IS NOT NULL AND value.time_stamp IS NOT NULL
),
k AS (SELECT brand, list(keyword) AS words FROM keywords WHERE active GROUP BY brand)
SELECT brand, date, count(*) AS posts, count(DISTINCT v.authorInfos.userId) AS authors,
       CAST(sum(v.itemInfos.commentCount + v.itemInfos.diggCount + v.itemInfos.shareCount) AS BIGINT) AS total_engagement
FROM p JOIN k ON list_has_any(string_split(v.itemInfos.text, ' '), words)
GROUP BY brand, date
"""
