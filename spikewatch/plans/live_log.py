"""Reports over the live message log (``post_log``): payload checks, window counts,
scores against stored or rebuilt baselines, and keyword subscriptions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.functions.schema import POST_TOKENS_SCHEMA
from spikewatch.functions.timekeys import minute_of_day, utc_date
from spikewatch.operators import baselines as B
from spikewatch.operators.forecast import fit_trend_season, forecast_windows
from spikewatch.operators import mentions as M
from spikewatch.operators import messages as G
from spikewatch.operators import posts as P
from spikewatch.operators import spikes as S
from spikewatch.plans import archive as A
from spikewatch.session import materialize
from spikewatch.sources.tables import read_table

LOG = "post_log"
WINDOW_COLUMNS = ["word", "window_start", "window_end", "mentions"]
SCORED_COLUMNS = WINDOW_COLUMNS + ["avg_mentions", "std_mentions", "is_outlier"]


def log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG)


def payload_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every log message, marked accepted or rejected, with its body as JSON text."""
    return P.read_payloads(log(spark, folder)).select(
        "kafka_partition", "kafka_offset", "accepted", "json", "error"
    )


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be read as a post, with raw bytes and the reason."""
    return (
        P.read_payloads(log(spark, folder))
        .where(~F.col("accepted"))
        .select("kafka_partition", "kafka_offset", "kafka_ts", "value", F.col("error").alias("reason"))
    )


def accepted_posts(spark: SparkSession, folder: str, narrow: bool = False) -> DataFrame:
    """Accepted messages parsed into a ``value`` post column (``narrow`` reads only the
    id, caption and time fields)."""
    schema = POST_TOKENS_SCHEMA if narrow else None
    payloads = P.read_payloads(log(spark, folder))
    return P.parse_posts(payloads, schema) if schema is not None else P.parse_posts(payloads)


def post_log_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted live posts as flat posts, identified by partition and offset."""
    return P.flatten_posts(accepted_posts(spark, folder), keep=["kafka_partition", "kafka_offset"])


def log_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return P.post_tokens(accepted_posts(spark, folder, narrow=True))


def window_mentions(spark: SparkSession, folder: str, window_minutes: int = 15) -> DataFrame:
    """Word mentions per epoch-aligned window, labelled with the date parts of its end."""
    return M.window_mentions(log_tokens(spark, folder), window_minutes)


def window_mentions_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute word mentions with the sorted ids of the posts behind each count."""
    return M.window_mentions(log_tokens(spark, folder), 15, with_ids=True, with_date_parts=False)


def closed_window_mentions(spark: SparkSession, folder: str, watermark_minutes: int = 15) -> DataFrame:
    """Windows a ``watermark_minutes`` watermark has closed by the end of the log: what an
    append-mode stream over the whole log has emitted.

    One pass aggregates the token rows per (word, window), keeping each group's latest
    event time (rows without a post id move the watermark but are not counted); the
    written aggregate then gives the log's latest event time and the closed windows,
    so the token rows are never kept or read twice.
    """
    tokens = log_tokens(spark, folder).where(F.col("event_time").isNotNull())
    groups = materialize(
        tokens.groupBy("word", F.window("event_time", "15 minutes").alias("w")).agg(
            F.count("post_id").alias("mentions"), F.max("event_time").alias("last_event")
        )
    )
    latest = groups.agg(F.max("last_event").alias("m")).first()["m"]
    counted = groups.where(F.col("mentions") > 0).select(
        "word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "mentions"
    )
    if latest is None:
        return counted.where(F.lit(False))
    horizon = latest - timedelta(minutes=watermark_minutes)
    return counted.where(F.col("window_end") <= F.lit(horizon))


def default_keyword(spark: SparkSession, folder: str) -> str:
    """The first active subscription keyword in sort order."""
    row = read_table(spark, folder, "keywords").where(F.col("active")).agg(F.min("keyword").alias("k")).first()
    return row["k"] if row["k"] is not None else ""


def keyword_lookup(spark: SparkSession, folder: str, keyword: str | None = None) -> DataFrame:
    """One keyword's count in every 15-minute window of the log's span, 0 where absent.

    Only this keyword is counted. The span's windows come from ``spark.range``, so the series
    is built in parallel.
    """
    if keyword is None:
        keyword = default_keyword(spark, folder)
    # One row per window feeds two jobs (the span, then the series); keep one written copy.
    counts = materialize(
        log_tokens(spark, folder)
        .where(F.col("post_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(F.unix_seconds(F.window("event_time", "15 minutes")["start"]).alias("second"))
        .agg(F.count_if(F.col("word") == F.lit(keyword)).alias("mentions"))
    )
    first, last = counts.agg(F.min("second"), F.max("second")).first()
    windows = 0 if first is None else (last - first) // 900 + 1
    grid = spark.range(windows).select((F.col("id") * 900 + F.lit(first or 0)).alias("second"))
    return grid.join(counts, "second", "left").select(
        F.timestamp_seconds("second").alias("window_start"),
        F.timestamp_seconds(F.col("second") + 900).alias("window_end"),
        F.coalesce(F.col("mentions"), F.lit(0)).cast("bigint").alias("mentions"),
    )


def mentions_of(spark: SparkSession, folder: str, subscriptions: DataFrame) -> DataFrame:
    """15-minute counts of the subscribed keywords alone."""
    words = subscriptions.select(F.col("keyword").alias("word")).distinct()
    return M.window_mentions(log_tokens(spark, folder).join(words, "word", "left_semi"), with_date_parts=False)


def log_day_bounds(spark: SparkSession, folder: str) -> tuple[datetime, datetime]:
    """UTC midnight of the log's first arrival day and of the day after its last one."""
    row = log(spark, folder).agg(F.min(utc_date("kafka_ts")).alias("lo"), F.max(utc_date("kafka_ts")).alias("hi")).first()
    lo = datetime.combine(row["lo"], datetime.min.time(), timezone.utc)
    hi = datetime.combine(row["hi"] + timedelta(days=1), datetime.min.time(), timezone.utc)
    return lo, hi


def keyword_window_series(
    spark: SparkSession,
    folder: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Per active subscription, every 15-minute window in ``[start, end)`` with the
    keyword's count, 0 where absent (default span: the log's arrival days)."""
    if start is None or end is None:
        lo, hi = log_day_bounds(spark, folder)
        start, end = start or lo, end or hi
    subs = S.active_subscriptions(read_table(spark, folder, "keywords")).select(
        "brand",
        "keyword",
        F.lit(start).cast("timestamp").alias("series_start"),
        F.lit(end).cast("timestamp").alias("series_end"),
    )
    return M.keyword_series(mentions_of(spark, folder, subs), subs).select("brand", "keyword", "window_start", "mentions")


def word_lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per word over all its 15-minute windows: last window end, mean and deviation."""
    return B.lifetime_stats(window_mentions(spark, folder))


def window_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's window counts smoothed over 2 preceding and 1 following windows."""
    return B.moving_average(window_mentions(spark, folder))


def counts_message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts with ids as keyed JSON messages for the counts topic."""
    return G.encode_counts(window_mentions_with_ids(spark, folder))


def stats_message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime word statistics as keyed JSON messages for the stats topic."""
    return G.encode_stats(word_lifetime_stats(spark, folder))


def stored_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_baselines")


def spike_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every 15-minute word window of the log scored against the word's latest stored
    baseline."""
    base = B.pick_stored_baseline(stored_baselines(spark, folder), "latest")
    counts = M.window_mentions(log_tokens(spark, folder), with_date_parts=False)
    return S.score_windows(counts, base).select(*SCORED_COLUMNS)


def spike_scores_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`spike_scores` against each word's oldest stored baseline, whose one-row
    frame has zero deviation; kept to compare with scores made under that rule."""
    base = B.pick_stored_baseline(stored_baselines(spark, folder), "earliest")
    counts = M.window_mentions(log_tokens(spark, folder), with_date_parts=False)
    return S.score_windows(counts, base).select(*SCORED_COLUMNS)


def spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged windows only, with the threshold each one crossed."""
    return S.alerts(spike_scores(spark, folder)).select(
        "word", "window_start", "window_end", "mentions", "avg_mentions", "std_mentions", "threshold"
    )


def keyword_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Which active keywords of each brand spiked, and in which windows."""
    subs = S.active_subscriptions(read_table(spark, folder, "keywords"))
    base = B.pick_stored_baseline(stored_baselines(spark, folder), "latest")
    spikes = S.alerts(S.score_windows(mentions_of(spark, folder, subs), base))
    return S.match_subscriptions(subs, spikes).select(
        "brand", "keyword", "window_start", "mentions", "threshold"
    )


def first_log_date(spark: SparkSession, folder: str) -> date:
    return log(spark, folder).agg(F.min(utc_date("kafka_ts")).alias("d")).first()["d"]


def spike_batch_end_to_end(spark: SparkSession, folder: str, cutoff: date | str | None = None) -> DataFrame:
    """Baselines from archive days before ``cutoff`` (default: the log's first arrival
    day), then the log's windows scored against them, in one batch."""
    if cutoff is None:
        cutoff = first_log_date(spark, folder)
    base = A.baseline_as_of(spark, folder, cutoff)
    counts = M.window_mentions(log_tokens(spark, folder), with_date_parts=False)
    return S.score_windows(counts, base).select(*SCORED_COLUMNS)


def spike_scores_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Log windows flagged against the archive's mean and deviation for the same word and
    15-minute slot of the day."""
    base = A.seasonal_slot_baseline(spark, folder)
    counts = M.window_mentions(log_tokens(spark, folder), with_date_parts=False).withColumn(
        "slot", (minute_of_day("window_start") / F.lit(15)).cast("int")
    )
    return S.score_windows(counts, base, keys=("word", "slot")).select(*SCORED_COLUMNS)


def spike_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive: each day's windows scored against baselines from earlier days.

    A word counted in a window of day d has a daily count on d, so its baseline "as of d"
    is the rolling-baseline row just before its row for d. ``lag`` over each word's daily
    rows finds it, which turns the as-of lookup into an equi-join on (word, day).
    """
    tokens = A.post_tokens(spark, folder).where(
        F.col("post_id").isNotNull() & F.col("event_time").isNotNull()
    )
    counts = M.window_mentions(tokens, with_date_parts=False).withColumn("date", utc_date("window_start"))
    rolling = B.rolling_baselines(M.daily_from_windows(counts))
    w = Window.partitionBy("word").orderBy("date")
    previous = rolling.select(
        "word",
        "date",
        F.lag("avg_mentions").over(w).alias("avg_mentions"),
        F.lag("std_mentions").over(w).alias("std_mentions"),
    )
    return S.score_windows(counts, previous, keys=("word", "date")).select(*SCORED_COLUMNS)


def post_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log messages parsed against the post schema, by partition and offset."""
    return accepted_posts(spark, folder)


def seasonal_trend_spike_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-word trend and time-of-day seasonality on the archive, forecast every
    15-minute window of the log, and flag windows far above their forecast."""
    tokens = A.post_tokens(spark, folder).where(F.col("post_id").isNotNull() & F.col("event_time").isNotNull())
    span = tokens.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    counts = M.window_mentions(log_tokens(spark, folder), with_date_parts=False)
    if span["lo"] is None:
        return counts.select(
            *WINDOW_COLUMNS,
            F.lit(0.0).alias("expected_mentions"),
            F.lit(0.0).alias("expected_std"),
            F.lit(0).alias("is_outlier"),
        )
    days = (span["hi"] - span["lo"]).days + 1
    trend, season = fit_trend_season(tokens, span["lo"], days)
    return forecast_windows(counts.select(*WINDOW_COLUMNS), trend, season, span["lo"])


# Reference SQL (DuckDB dialect): each archived day's windows scored against the latest
# rolling baseline dated strictly before that day (an as-of join).
SPIKE_BACKTEST_SQL = f"""
WITH t AS (SELECT * FROM ({A.POST_TOKENS_SQL}) WHERE post_id IS NOT NULL AND event_time IS NOT NULL),
b AS ({A.ROLLING_BASELINE_SQL}),
c AS (
  SELECT word, time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start, CAST(count(*) AS BIGINT) AS mentions
  FROM t GROUP BY 1, 2
),
s AS (
  SELECT c.word, c.window_start, c.window_start + INTERVAL 15 MINUTES AS window_end, c.mentions,
         coalesce(b.avg_mentions, 0.0) AS avg_mentions, coalesce(b.std_mentions, 0.0) AS std_mentions
  FROM c ASOF LEFT JOIN b ON c.word = b.word AND CAST(c.window_start AS DATE) > b.date
)
SELECT *, CASE WHEN mentions >= avg_mentions + 2.5 * std_mentions AND avg_mentions >= 1 THEN 1 ELSE 0 END AS is_outlier
FROM s
"""


def window_mentions_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute word mentions over the log with case, Unicode form and white space
    normalised, so that ``Sale``, ``sale`` and ``SALE`` count as one word."""
    return M.window_mentions(
        P.post_tokens(accepted_posts(spark, folder, narrow=True), normalize=True), with_date_parts=False
    )


def spike_scores_normalized(spark: SparkSession, folder: str, cutoff: date | str | None = None) -> DataFrame:
    """Normalised log windows scored against rolling baselines of normalised archive
    counts dated before ``cutoff`` (default: the log's first arrival day)."""
    if cutoff is None:
        cutoff = first_log_date(spark, folder)
    daily = A.daily_mentions_normalized(spark, folder).where(F.col("date") < F.lit(cutoff).cast("date"))
    base = B.latest_per_word(B.rolling_baselines(daily))
    return S.score_windows(window_mentions_normalized(spark, folder), base).select(*SCORED_COLUMNS)
