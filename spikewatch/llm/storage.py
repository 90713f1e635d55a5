"""Intermediate tables written once to the shared folder and read back with known sizes."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spikewatch.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Executors can be lost afterwards without recomputing it, and Spark knows the size of the
    files, so it broadcasts the table in a join only where it is small. The folder has a name
    of its own and stays until the shared folder is cleaned.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TurningTable:
    """A table that each step of a loop reads and writes anew, in two folders used in turn.

    The folder that a step overwrites holds the state before last, which no one reads any more. So
    a loop takes the room of two states, however long it runs.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.steps = spark, 0
        self.path = f"{shared_root(spark)}/{name}-{uuid4().hex}"

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.path}/{self.steps % 2}"
        self.steps += 1
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
