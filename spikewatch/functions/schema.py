"""The post record as the feed delivers it, and the typed schemas of derived messages."""

from __future__ import annotations

from pyspark.sql import types as T

_URLS = T.ArrayType(T.StringType())


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _url_lists(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _URLS) for n in names]


AUTHOR_INFO = T.StructType(
    _url_lists("covers", "coversLarger", "coversMedium")
    + _strings("nickName", "secUid", "signature", "uniqueId", "userId")
)

CHALLENGE_INFO = T.StructType(
    _strings("challengeId", "challengeName")
    + _url_lists("covers", "coversLarger", "coversMedium")
    + [T.StructField("isCommerce", T.BooleanType()), T.StructField("text", T.StringType())]
)

VIDEO_META = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("Duration", "height", "ratio", "width")]
)

ITEM_INFO = T.StructType(
    _strings("authorId")
    + [T.StructField("commentCount", T.LongType())]
    + _url_lists("covers", "coversDynamic", "coversOrigin")
    + _strings("createTime")
    + [
        T.StructField("diggCount", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("isActivityItem", T.BooleanType()),
        T.StructField("musicId", T.StringType()),
        T.StructField("shareCount", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "video",
            T.StructType([T.StructField("url", _URLS), T.StructField("videoMeta", VIDEO_META)]),
        ),
    ]
)

MUSIC_INFO = T.StructType(
    _strings("authorName")
    + _url_lists("covers", "coversLarger", "coversMedium")
    + _strings("musicId", "musicName", "original")
    + _url_lists("playUrl")
)

# One post. time_stamp is the producer's send time in epoch seconds, used as event time;
# it is a double so that second boundaries survive (a float32 would round by minutes).
POST_SCHEMA = T.StructType(
    [
        T.StructField("authorInfos", AUTHOR_INFO),
        T.StructField("challengeInfoList", T.ArrayType(CHALLENGE_INFO)),
        T.StructField("itemInfos", ITEM_INFO),
        T.StructField("musicInfos", MUSIC_INFO),
        T.StructField("time_stamp", T.DoubleType()),
    ]
)

# Narrow view of a post: the only fields the mention counters read. Parsing against it
# lets the JSON reader skip every other field.
POST_TOKENS_SCHEMA = T.StructType(
    [
        T.StructField(
            "itemInfos",
            T.StructType(
                [T.StructField("id", T.StringType()), T.StructField("text", T.StringType())]
            ),
        ),
        T.StructField("time_stamp", T.DoubleType()),
    ]
)

# Body of a window-count message: {"window": {"start", "end"}, "ids": [...], "TotalMentions": n}.
COUNTS_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "window",
            T.StructType(
                [T.StructField("start", T.StringType()), T.StructField("end", T.StringType())]
            ),
        ),
        T.StructField("ids", T.ArrayType(T.StringType())),
        T.StructField("TotalMentions", T.LongType()),
    ]
)

# Body of a word-stats message: {"latest_endtime", "avg_mentions", "std_mentions"}.
STATS_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("latest_endtime", T.StringType()),
        T.StructField("avg_mentions", T.DoubleType()),
        T.StructField("std_mentions", T.DoubleType()),
    ]
)

# Columns of a message log, whether read from the broker or from a Parquet copy of it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
