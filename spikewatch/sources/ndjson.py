"""Bulk loading of NDJSON post dumps.

Dump files hold one JSON post per line, without the send time. Lines may start with a
byte-order mark, end in a carriage return, be blank, truncated, or plain-text error
lines; only lines holding one JSON object become posts. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.payload import is_json_object
from spikewatch.functions.schema import POST_SCHEMA


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def stamp_posts(value: Column, stamp: Column | None) -> Column:
    """The post with ``time_stamp`` replaced by ``stamp`` (epoch seconds) when given."""
    return value if stamp is None else value.withField("time_stamp", stamp.cast("double"))


def dump_posts(lines: DataFrame, line: str = "line", keep: list[str] | None = None, stamp: Column | None = None) -> DataFrame:
    """Posts from a table of dump lines: ``keep`` columns, ``value`` post and ``accepted``.

    ``stamp`` supplies the send time the dumps lack; by default each post keeps the
    creation time it carries (``itemInfos.createTime``, epoch seconds as text).
    """
    text = clean_line(F.col(line))
    parsed = F.from_json(text, POST_SCHEMA)
    stamp = stamp if stamp is not None else parsed.getField("itemInfos").getField("createTime").try_cast("double")
    ok = is_json_object(text)
    return lines.select(
        *(keep or []),
        ok.alias("accepted"),
        F.when(ok, stamp_posts(parsed, stamp)).alias("value"),
    )


def read_ndjson_posts(spark: SparkSession, path: str) -> DataFrame:
    """NDJSON dump files as posts; unreadable lines are kept in ``_corrupt_record``."""
    schema = T.StructType(POST_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("encoding", "UTF-8")
        .json(path)
    )
