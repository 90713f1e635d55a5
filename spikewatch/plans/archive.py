"""Reports over the raw post archive (``post_archive``): flat posts, tokens, daily counts,
baselines and engagement rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.functions.timekeys import epoch_date
from spikewatch.operators import baselines as B
from spikewatch.operators import engagement as E
from spikewatch.operators import mentions as M
from spikewatch.operators import spikes as S
from spikewatch.operators import posts as P
from spikewatch.operators.ranking import global_rank
from spikewatch.sources.tables import read_table

ARCHIVE = "post_archive"


def archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE)


def post_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Archived posts as the 17-column flat post table."""
    return P.flatten_posts(archive(spark, folder))


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived post and distinct space-separated caption token."""
    return P.post_tokens(archive(spark, folder))


def daily_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Posts mentioning each word per UTC day, as the daily batch counts them."""
    return M.daily_mentions(post_tokens(spark, folder))


def daily_mentions_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mentions with NFKC, case folding and white-space splitting, so that
    ``Sale`` and ``sale`` count together."""
    rows = archive(spark, folder).where(
        F.col("value.itemInfos.id").isNotNull() & F.col("value.time_stamp").isNotNull()
    )
    return M.daily_mentions(P.post_tokens(rows, normalize=True))


def rolling_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and day: 7-row rolling mean and sample deviation of daily mentions,
    divided by the 96 windows of a day."""
    return B.rolling_baselines(daily_mentions(spark, folder))


def baseline_sqrt_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`rolling_baseline` with the deviation divided by sqrt(96), the scaling
    that fits independent windows."""
    return B.rolling_baselines(daily_mentions(spark, folder), std_scaling="sqrt")


def baseline_calendar_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling baselines over the last 7 calendar days instead of the last 7 rows."""
    return B.calendar_baselines(daily_mentions(spark, folder))


def last_archive_date(spark: SparkSession, folder: str) -> date | None:
    """Latest event date in the archive (one scalar aggregate)."""
    return (
        archive(spark, folder)
        .agg(F.max(epoch_date(F.col("value.time_stamp"))).alias("d"))
        .first()["d"]
    )


def baseline_as_of(spark: SparkSession, folder: str, as_of: date | str | None = None) -> DataFrame:
    """Per word, the rolling baseline built only from archive days strictly before
    ``as_of`` (default: the last archived day, i.e. replaying that day)."""
    if as_of is None:
        as_of = last_archive_date(spark, folder)
    daily = daily_mentions(spark, folder).where(F.col("date") < F.lit(as_of).cast("date"))
    return B.latest_per_word(B.rolling_baselines(daily))


def seasonal_slot_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and 15-minute slot of the day: mean and deviation of mentions over all
    archive days, zeros included."""
    return B.seasonal_slot_baselines(post_tokens(spark, folder))


def challenge_engagement_fused(spark: SparkSession, folder: str) -> DataFrame:
    """Daily engagement per fused challenge key (a post's names joined together)."""
    return E.daily_engagement(post_flatten(spark, folder), "challenge_name")


def challenge_engagement_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """Daily engagement per individual challenge."""
    return E.challenge_engagement_exploded(archive(spark, folder))


def author_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily engagement per author id."""
    return E.daily_engagement(post_flatten(spark, folder), "user_id")


def music_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily engagement per music track id."""
    return E.daily_engagement(post_flatten(spark, folder), "music_id")


def musician_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily engagement per musician name (names kept exactly)."""
    return E.daily_engagement(post_flatten(spark, folder), "musician_name")


def challenge_engagement_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Fused challenge engagement ranked across all dates, highest first; ties share a rank."""
    return global_rank(challenge_engagement_fused(spark, folder), "total_engagement").select(
        "date", "challenge_name", "total_engagement", "rank"
    )


def top_authors_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the authors ranked in the top ``k`` by engagement, ties at the cut kept."""
    return E.top_per_day(author_engagement(spark, folder), "user_id", k).select(
        "date", "user_id", "total_engagement", "rank"
    )


def duplicate_post_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts archived more than once: copies, distinct versions and ingest-date spread.

    Versions are counted by a 64-bit hash of the whole record, so a post's copies are
    compared without shipping the records themselves through the shuffle.
    """
    rows = archive(spark, folder).where(
        F.col("value").isNotNull() & F.col("value.itemInfos.id").isNotNull()
    )
    version = F.xxhash64(F.to_json(F.col("value")))
    return (
        rows.groupBy(F.col("value.itemInfos.id").alias("post_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("distinct_versions"),
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
        )
        .where(F.col("copies") > 1)
    )


def trending_words_approx(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Per day, the ``k`` most-mentioned words with their counts.

    The counts come from the distributed daily aggregation, so they are exact and each
    task holds bounded state; the per-day cut is a window group limit applied before the
    shuffle. Ties at the cut are broken by word.
    """
    daily = daily_mentions(spark, folder)
    w = Window.partitionBy("date").orderBy(F.col("mentions").desc(), F.col("word"))
    return (
        daily.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select("date", "word", F.col("mentions").alias("est_mentions"))
    )


def distinct_authors_per_word_approx(
    spark: SparkSession, folder: str, relative_sd: float | None = None
) -> DataFrame:
    """Per day and word, the number of distinct authors mentioning it.

    By default the count is exact: Spark de-duplicates (date, word, author) with a
    partial aggregation and then counts, which needs no per-group buffer. With
    ``relative_sd`` it uses HyperLogLog++ sketches instead.
    """
    rows = archive(spark, folder).where(F.col("value").isNotNull())
    tokens = P.post_tokens(rows, keep=[F.col("value.authorInfos.userId").alias("author")])
    tokens = tokens.where(F.col("date").isNotNull())
    if relative_sd is None:
        est = F.count_distinct("author")
    else:
        est = F.approx_count_distinct("author", relative_sd)
    return tokens.groupBy("date", "word").agg(est.cast("bigint").alias("est_authors"))


def engagement_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per day and fused challenge: post count and approximate median and 90th percentile
    of engagement, from bounded-size quantile sketches."""
    flat = post_flatten(spark, folder).where(
        F.col("date").isNotNull() & F.col("engagement_count").isNotNull()
    )
    q = F.percentile_approx("engagement_count", [0.5, 0.9], accuracy)
    return flat.groupBy("date", "challenge_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "date",
        "challenge_name",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


# Reference SQL (DuckDB dialect) over the same tables, one view per table name.

# Flat posts, with fused challenge fields, engagement and UTC event date.
POST_FLATTEN_SQL = """
WITH p AS (
  SELECT value AS v,
         list_transform(value.challengeInfoList, lambda c: c.isCommerce) AS flags
  FROM post_archive WHERE value IS NOT NULL
)
SELECT v.authorInfos.uniqueId AS unique_id,
       v.authorInfos.userId AS user_id,
       coalesce(array_to_string(list_filter(list_transform(v.challengeInfoList, lambda c: c.challengeId), lambda x: x IS NOT NULL), ''), '') AS challenge_id,
       coalesce(array_to_string(list_filter(list_transform(v.challengeInfoList, lambda c: c.challengeName), lambda x: x IS NOT NULL), ''), '') AS challenge_name,
       CASE WHEN len(list_filter(flags, lambda x: x IS NOT NULL)) = 1
            THEN list_filter(flags, lambda x: x IS NOT NULL)[1] END AS is_commerce,
       v.itemInfos.commentCount AS comment_count,
       v.itemInfos.diggCount AS digg_count,
       v.itemInfos.id AS post_id,
       v.itemInfos.isActivityItem AS is_activity_item,
       v.itemInfos.shareCount AS share_count,
       v.itemInfos.text AS text,
       v.musicInfos.authorName AS musician_name,
       v.musicInfos.musicId AS music_id,
       v.musicInfos.musicName AS music_name,
       v.time_stamp AS time_stamp,
       v.itemInfos.commentCount + v.itemInfos.diggCount + v.itemInfos.shareCount AS engagement_count,
       DATE '1970-01-01' + CAST(floor(floor(v.time_stamp) / 86400) AS INTEGER) AS date
FROM p
"""

# Distinct space-separated caption tokens per archived post.
POST_TOKENS_SQL = """
SELECT value.itemInfos.id AS post_id,
       make_timestamp(CAST(floor(value.time_stamp) AS BIGINT) * 1000000) AS event_time,
       DATE '1970-01-01' + CAST(floor(floor(value.time_stamp) / 86400) AS INTEGER) AS date,
       unnest(list_distinct(string_split(value.itemInfos.text, ' '))) AS word
FROM post_archive
WHERE value IS NOT NULL AND value.itemInfos.text IS NOT NULL
"""

# Posts per UTC day mentioning each word.
DAILY_MENTIONS_SQL = f"""
WITH t AS ({POST_TOKENS_SQL})
SELECT date, word, count(*) AS mentions
FROM t WHERE post_id IS NOT NULL AND date IS NOT NULL
GROUP BY date, word
"""

# 7-row rolling mean and sample deviation of daily mentions, per 15-minute window.
ROLLING_BASELINE_SQL = f"""
WITH d AS ({DAILY_MENTIONS_SQL})
SELECT date, word,
       avg(mentions) OVER w / 96.0 AS avg_mentions,
       coalesce(stddev_samp(mentions) OVER w / 96.0, 0.0) AS std_mentions
FROM d
WINDOW w AS (PARTITION BY word ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# As the rolling baseline, with the deviation divided by sqrt(96).
BASELINE_SQRT_SCALING_SQL = f"""
WITH d AS ({DAILY_MENTIONS_SQL})
SELECT date, word,
       avg(mentions) OVER w / 96.0 AS avg_mentions,
       coalesce(stddev_samp(mentions) OVER w / sqrt(96.0), 0.0) AS std_mentions
FROM d
WINDOW w AS (PARTITION BY word ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# Rolling baseline over the last 7 calendar days.
BASELINE_CALENDAR_FRAME_SQL = f"""
WITH d AS ({DAILY_MENTIONS_SQL})
SELECT date, word,
       avg(mentions) OVER w / 96.0 AS avg_mentions,
       coalesce(stddev_samp(mentions) OVER w / 96.0, 0.0) AS std_mentions
FROM d
WINDOW w AS (PARTITION BY word ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

# Baseline from history strictly before the last archived day, latest row per word.
BASELINE_AS_OF_SQL = f"""
WITH d AS ({DAILY_MENTIONS_SQL}),
c AS (SELECT max(date) AS cutoff FROM d),
b AS (
  SELECT date, word,
         avg(mentions) OVER w / 96.0 AS avg_mentions,
         coalesce(stddev_samp(mentions) OVER w / 96.0, 0.0) AS std_mentions
  FROM d WHERE date < (SELECT cutoff FROM c)
  WINDOW w AS (PARTITION BY word ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT date, word, avg_mentions, std_mentions FROM b
QUALIFY row_number() OVER (PARTITION BY word ORDER BY date DESC) = 1
"""

# Per (word, slot of day): mean and deviation over every day of the history, zeros included.
SEASONAL_SLOT_BASELINE_SQL = f"""
WITH t AS (SELECT * FROM ({POST_TOKENS_SQL}) WHERE post_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM t),
slots AS (
  SELECT word, CAST(floor((epoch(event_time) % 86400) / 900) AS INTEGER) AS slot, date, count(*) AS x
  FROM t GROUP BY ALL
),
keys AS (SELECT DISTINCT word, slot FROM slots),
grid AS (
  SELECT k.word, k.slot, d.date, coalesce(s.x, 0) AS x
  FROM keys k CROSS JOIN days d
  LEFT JOIN slots s ON s.word = k.word AND s.slot = k.slot AND s.date = d.date
)
SELECT word, slot, CAST(sum(x) AS BIGINT) AS mentions_total, avg(x) AS avg_mentions,
       coalesce(stddev_samp(x), 0.0) AS std_mentions
FROM grid GROUP BY word, slot
"""

# Daily engagement per fused challenge key.
CHALLENGE_ENGAGEMENT_FUSED_SQL = f"""
SELECT date, challenge_name, CAST(sum(engagement_count) AS BIGINT) AS total_engagement
FROM ({POST_FLATTEN_SQL}) WHERE date IS NOT NULL GROUP BY date, challenge_name
"""

# Daily engagement per author.
AUTHOR_ENGAGEMENT_SQL = f"""
SELECT date, user_id, CAST(sum(engagement_count) AS BIGINT) AS total_engagement
FROM ({POST_FLATTEN_SQL}) WHERE date IS NOT NULL GROUP BY date, user_id
"""

# Daily engagement per music track.
MUSIC_ENGAGEMENT_SQL = f"""
SELECT date, music_id, CAST(sum(engagement_count) AS BIGINT) AS total_engagement
FROM ({POST_FLATTEN_SQL}) WHERE date IS NOT NULL GROUP BY date, music_id
"""

# Daily engagement per musician.
MUSICIAN_ENGAGEMENT_SQL = f"""
SELECT date, musician_name, CAST(sum(engagement_count) AS BIGINT) AS total_engagement
FROM ({POST_FLATTEN_SQL}) WHERE date IS NOT NULL GROUP BY date, musician_name
"""

# Daily engagement per distinct challenge carried by a post.
CHALLENGE_ENGAGEMENT_EXPLODED_SQL = """
WITH p AS (
  SELECT DATE '1970-01-01' + CAST(floor(floor(value.time_stamp) / 86400) AS INTEGER) AS date,
         value.itemInfos.commentCount + value.itemInfos.diggCount + value.itemInfos.shareCount AS e,
         list_distinct(list_transform(value.challengeInfoList, lambda c: c.challengeName)) AS names
  FROM post_archive WHERE value IS NOT NULL
),
x AS (SELECT date, e, unnest(names) AS challenge_name FROM p)
SELECT date, challenge_name, CAST(sum(e) AS BIGINT) AS total_engagement
FROM x WHERE date IS NOT NULL AND challenge_name IS NOT NULL GROUP BY date, challenge_name
"""

# Fused challenge engagement ranked across all dates.
CHALLENGE_ENGAGEMENT_RANKED_SQL = f"""
SELECT date, challenge_name, total_engagement,
       CASE WHEN total_engagement IS NULL THEN NULL
            ELSE CAST(rank() OVER (ORDER BY total_engagement DESC NULLS LAST) AS INTEGER) END AS rank
FROM ({CHALLENGE_ENGAGEMENT_FUSED_SQL})
"""

# Top ten authors per day by engagement, ties at the cut kept.
TOP_AUTHORS_DAILY_SQL = f"""
SELECT * FROM (
  SELECT date, user_id, total_engagement,
         CAST(rank() OVER (PARTITION BY date ORDER BY total_engagement DESC) AS INTEGER) AS rank
  FROM ({AUTHOR_ENGAGEMENT_SQL})
  WHERE user_id IS NOT NULL AND total_engagement IS NOT NULL
) WHERE rank <= 10
"""

# Posts archived more than once.
DUPLICATE_POST_REPORT_SQL = """
SELECT value.itemInfos.id AS post_id, count(*) AS copies, count(DISTINCT value) AS distinct_versions,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date
FROM post_archive WHERE value IS NOT NULL AND value.itemInfos.id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

# Distinct authors per day and word.
DISTINCT_AUTHORS_PER_WORD_SQL = """
WITH t AS (
  SELECT DATE '1970-01-01' + CAST(floor(floor(value.time_stamp) / 86400) AS INTEGER) AS date,
         value.authorInfos.userId AS author,
         unnest(list_distinct(string_split(value.itemInfos.text, ' '))) AS word
  FROM post_archive WHERE value IS NOT NULL AND value.itemInfos.text IS NOT NULL
)
SELECT date, word, count(DISTINCT author) AS est_authors FROM t WHERE date IS NOT NULL GROUP BY date, word
"""

# Top 100 words per day by mentions, ties broken by word.
TRENDING_WORDS_SQL = f"""
SELECT date, word, est_mentions FROM (
  SELECT date, word, mentions AS est_mentions,
         row_number() OVER (PARTITION BY date ORDER BY mentions DESC, word) AS r
  FROM ({DAILY_MENTIONS_SQL})
) WHERE r <= 100
"""


def spike_slice(posts: DataFrame) -> DataFrame:
    """The whole batch spike detection over any posts (a ``value`` post column):
    tokens, daily counts, rolling baselines, the latest baseline per word, and every
    15-minute window scored against it."""
    # Long captions have hundreds of words, nearly all of them once in a window, so counting before the
    # shuffle saves little. Dealt out by word, token rows are shuffled once for all steps, which group or
    # join by word; the hash join leaves the windows unsorted.
    counts = M.window_mentions(P.post_tokens(posts).repartition("word"), with_date_parts=False)
    baselines = B.latest_per_word(B.rolling_baselines(M.daily_from_windows(counts))).hint("shuffle_hash")
    return S.score_windows(counts, baselines).select(
        "word", "window_start", "window_end", "mentions", "avg_mentions", "std_mentions", "is_outlier"
    )
