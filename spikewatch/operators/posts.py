"""Posts: reading message bodies, flattening the nested record, splitting captions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spikewatch.functions.payload import normalize_payload
from spikewatch.functions.schema import POST_SCHEMA
from spikewatch.functions.text import distinct_tokens, normalized_tokens
from spikewatch.functions.timekeys import epoch_date, event_time

# The flat post table: one row per post, scalar columns only.
FLAT_POST_COLUMNS = [
    "unique_id",
    "user_id",
    "challenge_id",
    "challenge_name",
    "is_commerce",
    "comment_count",
    "digg_count",
    "post_id",
    "is_activity_item",
    "share_count",
    "text",
    "musician_name",
    "music_id",
    "music_name",
    "time_stamp",
    "engagement_count",
    "date",
]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch DataFrame over the cluster's cores when it arrives in fewer
    partitions (a log copy in one file, say), so per-row Python work runs in parallel.
    Inputs that already have enough partitions are left as they are. A stream is always spread,
    since any of its micro-batches may come in one file."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = 0 if df.isStreaming else df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input's partitioning.
        return df
    return df.repartition(cores) if partitions < cores else df


def read_payloads(log: DataFrame) -> DataFrame:
    """Add ``accepted``, ``json`` and ``error`` for each message of a log.

    Bodies are read without evaluation (see :mod:`spikewatch.functions.payload`).
    """
    return (
        spread(log).withColumn("_payload", normalize_payload(F.col("value")))
        .withColumn("accepted", F.col("_payload.accepted"))
        .withColumn("json", F.col("_payload.json"))
        .withColumn("error", F.col("_payload.error"))
        .drop("_payload")
    )


def parse_posts(payloads: DataFrame, schema: StructType = POST_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Accepted messages parsed into a ``value`` post column.

    Unknown keys are ignored, missing ones become null, and a field of the wrong type is
    null on its own without losing the rest of the post. Pass a narrower ``schema`` (for
    example :data:`POST_TOKENS_SCHEMA`) when only a few fields are needed.
    """
    keep = keep or ["kafka_partition", "kafka_offset"]
    return payloads.where(F.col("accepted")).select(
        *keep, F.from_json(F.col("json"), schema).alias("value")
    )


def fused(values: Column) -> Column:
    """Values of an array joined with no separator, nulls skipped; '' for null or empty."""
    return F.concat_ws("", values)


def single_flag(flags: Column) -> Column:
    """The one non-null flag of an array, or null when there are none or several."""
    present = F.filter(flags, lambda x: x.isNotNull())
    return F.when(F.size(present) == 1, F.element_at(present, 1))


def engagement(comments: Column, likes: Column, shares: Column) -> Column:
    """Comments + likes + shares; null when any part is null (or the sum overflows)."""
    return F.try_add(F.try_add(comments, likes), shares)


def flatten_posts(df: DataFrame, post: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Nested posts to the 17-column flat post table (plus ``keep`` columns first).

    Challenge ids and names of a post are fused into one string in list order, the
    commerce flag is kept only when exactly one challenge states it, and ``date`` is the
    UTC date of the floored send time. Rows with a null post are dropped.
    """
    v = F.col(post)
    challenges = v.getField("challengeInfoList")
    item = v.getField("itemInfos")
    author = v.getField("authorInfos")
    music = v.getField("musicInfos")
    comments = item.getField("commentCount")
    likes = item.getField("diggCount")
    shares = item.getField("shareCount")
    return df.where(v.isNotNull()).select(
        *(keep or []),
        author.getField("uniqueId").alias("unique_id"),
        author.getField("userId").alias("user_id"),
        fused(challenges.getField("challengeId")).alias("challenge_id"),
        fused(challenges.getField("challengeName")).alias("challenge_name"),
        single_flag(challenges.getField("isCommerce")).alias("is_commerce"),
        comments.alias("comment_count"),
        likes.alias("digg_count"),
        item.getField("id").alias("post_id"),
        item.getField("isActivityItem").alias("is_activity_item"),
        shares.alias("share_count"),
        item.getField("text").alias("text"),
        music.getField("authorName").alias("musician_name"),
        music.getField("musicId").alias("music_id"),
        music.getField("musicName").alias("music_name"),
        v.getField("time_stamp").alias("time_stamp"),
        engagement(comments, likes, shares).alias("engagement_count"),
        epoch_date(v.getField("time_stamp")).alias("date"),
    )


def post_tokens(
    df: DataFrame,
    post: str = "value",
    keep: list[str] | None = None,
    normalize: bool = False,
    separator: str = " ",
) -> DataFrame:
    """One row per post and distinct caption token: ``post_id, event_time, date, word``.

    Posts with a null post or caption give no rows. ``normalize`` switches to the
    case-folding, white-space tokeniser.
    """
    v = F.col(post)
    text = v.getField("itemInfos").getField("text")
    tokens = normalized_tokens(text) if normalize else distinct_tokens(text, separator)
    ts = v.getField("time_stamp")
    return (
        df.where(v.isNotNull() & text.isNotNull())
        .select(
            *(keep or []),
            v.getField("itemInfos").getField("id").alias("post_id"),
            event_time(ts).alias("event_time"),
            epoch_date(ts).alias("date"),
            F.explode(tokens).alias("word"),
        )
    )
