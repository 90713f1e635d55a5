"""The raw post archive written by the streaming archive writer.

It is a Parquet folder partitioned by event ``date`` (and by micro-batch below that),
so a day's scan reads only that day's folders. :mod:`spikewatch.streaming.compaction` keeps
copies with fewer files in a folder beside it; readers take a day's copy where there is one.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.schema import POST_SCHEMA

COLUMNS = ["ingest_date", "value", "date"]
MERGES_SCHEMA = "version bigint, last_batch bigint, date date, folder string"


class Merged(NamedTuple):
    """What the copies hold: all micro-batches up to ``last_batch``, each day in a folder of its own."""

    version: int
    last_batch: int
    folders: dict[date | None, str]


def merged_days(spark: SparkSession, path: str) -> Merged:
    """The latest copies of the archive at ``path``, one entry for each day."""
    try:
        merges = spark.read.schema(MERGES_SCHEMA).parquet(f"{path}_merged/merges")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return Merged(0, -1, {})
    latest = F.max(F.struct("version", "last_batch", "folder")).alias("latest")
    days = merges.groupBy("date").agg(latest).select("date", "latest.*").collect()
    return Merged(max(d.version for d in days), max(d.last_batch for d in days), {d.date: d.folder for d in days})


def copies(reader: DataFrameReader, path: str, merged: Merged) -> DataFrame:
    """The files of the copies in ``merged``, which must name a day; ``date`` is a partition column."""
    folders = [f"{path}_merged/days/{folder}" for folder in merged.folders.values()]
    return reader.option("basePath", f"{path}_merged/days").load(folders)


def read_copies(spark: SparkSession, path: str, merged: Merged) -> DataFrame:
    """The posts in the copies of ``merged``."""
    schema = T.StructType().add("ingest_date", "date").add("value", POST_SCHEMA).add("date", "date")
    if not merged.folders:
        return spark.createDataFrame([], schema)
    return copies(spark.read.format("parquet").schema(schema), path, merged)


def unmerged(archive: DataFrame, merged: Merged) -> DataFrame:
    """Rows of the archive folder that are in no copy; imported history (negative batches) never is."""
    return archive.where((F.col("batch_id") < 0) | (F.col("batch_id") > merged.last_batch))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive: ``ingest_date``, ``value`` and event ``date``."""
    merged = merged_days(spark, path)
    archive = spark.read.parquet(path)
    if not merged.folders:
        return archive.select(COLUMNS)
    return unmerged(archive, merged).select(COLUMNS).union(read_copies(spark, path, merged).select(COLUMNS))


def read_archive_day(spark: SparkSession, path: str, day: date | str) -> DataFrame:
    """One event day of the archive; the filter on the partition column prunes folders."""
    return read_archive(spark, path).where(F.col("date") == F.lit(day).cast("date"))
