"""Batch-id keyed outputs for ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<root>/batch_id=<n>``, replacing that folder. A
micro-batch that is replayed after a failure therefore rewrites its own rows instead of
appending them again, and readers see every batch at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches written under ``root``, with their ``batch_id``."""
    return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")


def last_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch per key: the final value of an update-mode output."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return batches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")
