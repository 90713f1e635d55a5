"""Few large files for each day of the archive instead of many small ones.

The archive writer leaves a file or more for each day and micro-batch. Compaction copies the finished
micro-batches of each day into as few files as their size needs. A one-row-per-day file then lists the
copies, which shows all of them to readers at once. The writer may go on meanwhile: micro-batches that
are not finished stay where they are until the next compaction. A run that stops halfway has listed
nothing, so readers go on with what was there.

Replaced files are not removed. Readers no longer open them, so whoever owns the archive can delete
micro-batches up to the last merged one, and unlisted copies, when no reader from before is left.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql import functions as F

from spikewatch.sources.archive import COLUMNS, MERGES_SCHEMA, copies, merged_days, read_copies, unmerged

#: Spark's folder name for rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def listing(spark: SparkSession) -> DataFrameReader:
    """Lists Parquet files with their ``length`` and partition columns; nothing reads their content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")


def compact_archive(spark: SparkSession, path: str, target_bytes: int = 512 << 20, finished: int | None = None) -> int:
    """Merge the small files of the archive at ``path``; returns how many days were rewritten.

    Files come to at most about ``target_bytes``, and no day keeps files that fit into fewer. ``finished``
    is the last micro-batch that is surely complete. By default that is the one before the newest, since the
    writer starts a micro-batch only after the one before it; pass the newest when the writer has stopped.
    One compaction of an archive at a time.
    """
    files = listing(spark).load(path)
    if "batch_id" not in files.columns:  # no post yet
        return 0
    if finished is None:
        finished = files.agg(F.max("batch_id")).first()[0] - 1
    rewritten = set()
    # Merged files can be smaller than their parts together, so a day may fit into fewer files once it is written.
    while days := merge_once(spark, path, target_bytes, finished):
        rewritten |= days
    return len(rewritten)


def merge_once(spark: SparkSession, path: str, target_bytes: int, finished: int) -> set:
    """Rewrite the days that have new micro-batches or more files than they need; returns them."""
    merged = merged_days(spark, path)
    totals = F.count("*").alias("files"), F.sum("length").alias("bytes")
    listed = copies(listing(spark), path, merged).groupBy("date").agg(*totals).collect() if merged.folders else []
    sizes = {r.date: (r.files, r.bytes) for r in listed}
    fresh = F.col("batch_id").between(0, finished)
    added = unmerged(listing(spark).load(path), merged).where(fresh).groupBy("date").agg(*totals).collect()
    added = {r.date: r.bytes for r in added}
    plan = []
    for day in sizes.keys() | added.keys():
        files, size = sizes.get(day, (0, 0))
        needed = -(-(size + added.get(day, 0)) // target_bytes)
        if day in added or needed < files:
            plan.append((day, needed))
    if not plan:
        return set()
    days = spark.createDataFrame(plan, "day date, files bigint")  # a row for each day
    new = unmerged(spark.read.parquet(path), merged).where(fresh)
    posts = new.select(COLUMNS).union(read_copies(spark, path, merged).select(COLUMNS))
    # Rows are dealt out in turn, so that the files of a day come out alike, whatever the rows hold.
    slot = F.monotonically_increasing_id() % F.col("files")
    run = uuid4().hex
    (
        posts.join(F.broadcast(days), F.col("date").eqNullSafe(F.col("day"))).withColumn("slot", slot)
        .repartition(sum(files for _, files in plan), "date", "slot").select(*COLUMNS, "slot")
        .write.partitionBy("date", "slot").parquet(f"{path}_merged/days/run={run}")
    )
    last = max(finished, merged.last_batch)
    listed = [(merged.version + 1, last, day, f"run={run}/date={day or NO_DATE}") for day, _ in plan]
    spark.createDataFrame(listed, MERGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}_merged/merges")
    return {day for day, _ in plan}
