"""Global competition ranking without funnelling the table through one task.

``rank() OVER (ORDER BY x DESC)`` with no partition moves every row into a single task. Here the rows
are dealt out by value range instead, and ranked within each range:

1. the table is computed once and written in ranges, greatest values first; rows with one value may
   fill several ranges, so a value that most rows share burdens no task;
2. each range reports how many rows it has, its greatest and least value, and how often the latter
   occurs: a few numbers, which add up to the rows that lie above the range;
3. a row's rank is its rank within the range plus that offset. Only the greatest value of a range
   can occur in earlier ones too; those rows are not above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.session import materialize


def _offsets(ranges: list) -> list[tuple[int, int, int]]:
    """For each range: its number, the rows before it, and the rows above its greatest value."""
    found, before, last, ties = [], 0, None, 0
    for r in ranges:
        ties = ties if r["top"] == last else 0
        found.append((r["_range"], before, before - ties))
        before += r["rows"]
        ties = r["ties"] + (ties if r["top"] == r["low"] else 0)
        last = r["low"]
    return found


def global_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1 + rows with a strictly greater non-null ``value``; null for null."""
    own = F.col(value)
    dealt = df.repartitionByRange(own.desc_nulls_last(), F.xxhash64(*df.columns))
    rows = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    per_value = rows.where(own.isNotNull()).groupBy("_range", value).agg(F.count(F.lit(1)).alias("n"))
    ranges = per_value.groupBy("_range").agg(
        F.sum("n").alias("rows"), F.max(value).alias("top"), F.min(value).alias("low"), F.min_by("n", value).alias("ties")
    )
    # One row for each range.
    offsets = df.sparkSession.createDataFrame(_offsets(ranges.orderBy("_range").collect()), "_range int, _before bigint, _above bigint")
    within = F.rank().over(Window.partitionBy("_range").orderBy(own.desc_nulls_last()))
    ranked = rows.withColumn("_rank", within).join(F.broadcast(offsets), "_range", "left")
    place = F.col("_rank") + F.when(F.col("_rank") == 1, F.col("_above")).otherwise(F.col("_before"))
    return ranked.withColumn(rank_col, F.when(own.isNotNull(), place).cast("int")).drop("_range", "_rank", "_before", "_above")
