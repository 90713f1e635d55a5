"""What follows from a flagged window: incidents, how fast it was noticed, and what it is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.functions.schema import POST_TOKENS_SCHEMA
from spikewatch.functions.text import distinct_tokens
from spikewatch.functions.timekeys import event_time
from spikewatch.operators import baselines as B
from spikewatch.operators import mentions as M
from spikewatch.operators import posts as P
from spikewatch.operators import spikes as S
from spikewatch.operators.incidents import group_incidents
from spikewatch.plans import live_log as L
from spikewatch.session import materialize
from spikewatch.sources.tables import read_table


def counted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The log messages that mention counts are made of, read once: id, caption, event and arrival time."""
    posts = P.parse_posts(
        P.read_payloads(L.log(spark, folder)), POST_TOKENS_SCHEMA, keep=["kafka_partition", "kafka_offset", "kafka_ts"]
    )
    sound = "value.itemInfos.id IS NOT NULL AND value.itemInfos.text IS NOT NULL AND value.time_stamp IS NOT NULL"
    return materialize(posts.where(sound))


def message_words(messages: DataFrame) -> DataFrame:
    """One row for each message and distinct word, with its window."""
    words = P.post_tokens(messages, keep=["kafka_partition", "kafka_offset", "kafka_ts"])
    window = F.window("event_time", "15 minutes")
    return words.where("event_time IS NOT NULL").select("*", window["start"].alias("window_start"))


def log_alerts(spark: SparkSession, folder: str, words: DataFrame) -> DataFrame:
    """The flagged windows of ``words``, each with the threshold it crossed."""
    base = B.pick_stored_baseline(L.stored_baselines(spark, folder), "latest")
    return materialize(S.alerts(S.score_windows(M.window_mentions(words, with_date_parts=False), base)))


def spike_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every flagged window of the log with the incident it belongs to, named by its first window and word."""
    words = message_words(counted_messages(spark, folder))
    alerts = log_alerts(spark, folder, words)
    posts = words.join(alerts.select("word", "window_start"), ["word", "window_start"], "left_semi")
    distinct = materialize(posts.select("window_start", "word", "post_id").distinct())
    return group_incidents(alerts.select("word", "window_start", "window_end", "mentions"), distinct).drop("window_end")


def alert_delay(spark: SparkSession, folder: str) -> DataFrame:
    """When the running count of each flagged window first reached its threshold, by arrival time."""
    words = message_words(counted_messages(spark, folder))
    alerts = log_alerts(spark, folder, words)
    arrivals = words.join(alerts, ["word", "window_start"]).groupBy(*alerts.columns, "kafka_ts").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("word", "window_start").orderBy("kafka_ts"))
    raised = arrivals.withColumn("so_far", so_far).where("so_far >= threshold").groupBy(
        "word", "window_start", "window_end", "mentions"
    ).agg(F.min("kafka_ts").alias("alerted_at"))
    waited = F.unix_micros("alerted_at") - F.unix_micros("window_start")
    return raised.select(
        "word", "window_start", "mentions", "alerted_at", F.floor(waited / 1_000_000).alias("delay_seconds"),
        (F.col("alerted_at") < F.col("window_end")).alias("while_open"),
    )


def alert_companion_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each keyword alert, the ``k`` words that its posts use most beyond their usual share."""
    messages = counted_messages(spark, folder)
    words = message_words(messages)
    subs = S.active_subscriptions(read_table(spark, folder, "keywords"))
    watched = words.join(subs.select(F.col("keyword").alias("word")).distinct(), "word", "left_semi")
    alerts = log_alerts(spark, folder, watched).select(F.col("word").alias("keyword"), "window_start", "mentions")
    behind = words.withColumnRenamed("word", "keyword").join(alerts, ["keyword", "window_start"]).select(
        "keyword", "window_start", "mentions", "kafka_partition", "kafka_offset"
    )
    # Only the messages behind an alert are split into words again.
    caption = F.explode(distinct_tokens(F.col("value.itemInfos.text"))).alias("companion")
    together = (
        messages.join(behind, ["kafka_partition", "kafka_offset"]).select("keyword", "window_start", "mentions", caption)
        .where("companion != '' AND companion != keyword")
        .groupBy("keyword", "window_start", "mentions", "companion").agg(F.count(F.lit(1)).alias("together"))
    )
    usual = words.groupBy(F.col("word").alias("companion")).agg(F.count(F.lit(1)).alias("usual"))
    total = messages.where(event_time("value.time_stamp").isNotNull()).count()
    # Whole numbers keep the ranking exact: the excess times the number of messages.
    excess = (F.col("together") * F.lit(total) - F.col("mentions") * F.col("usual")).alias("exact")
    best = Window.partitionBy("keyword", "window_start").orderBy(F.col("exact").desc())
    top = together.join(usual, "companion").select("*", excess).where("exact > 0").withColumn("rank", F.rank().over(best)).where(
        F.col("rank") <= k
    )
    return subs.join(top, "keyword").select(
        "brand", "keyword", "window_start", "companion", "together", (F.col("exact") / total).alias("excess"), "rank"
    )
