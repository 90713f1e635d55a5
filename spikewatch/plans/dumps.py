"""Reports over NDJSON post dumps (``dump_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators import posts as P
from spikewatch.sources.ndjson import dump_posts
from spikewatch.sources.tables import read_table


def sent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines with the time at which the producer sent each (``sent_at``); null where it is unknown."""
    sends = read_table(spark, folder, "dump_sends").select("file_name", "line_no", "sent_at")
    return read_table(spark, folder, "dump_lines").join(sends, ["file_name", "line_no"], "left")


def dump_post_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flat posts from every readable dump line, stamped with the time they were sent,
    identified by file and line number."""
    sent = F.unix_micros("sent_at") / 1_000_000
    posts = dump_posts(sent_lines(spark, folder), keep=["file_name", "line_no"], stamp=sent)
    return P.flatten_posts(posts.where(F.col("accepted")), keep=["file_name", "line_no"])


def dump_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines that hold no JSON object: blank, truncated or plain-text lines."""
    lines = read_table(spark, folder, "dump_lines")
    posts = dump_posts(lines, keep=["file_name", "line_no", "line"])
    return posts.where(~F.col("accepted")).select("file_name", "line_no", "line")
