"""The relational store that keeps daily word counts for other tools to query.

Two implementations share one small interface: :class:`JdbcStore` for a database
reached through Spark's JDBC source (PostgreSQL in production), and
:class:`ParquetStore` for a folder of Parquet files. Both append in bulk from the
executors; neither pulls rows through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcStore:
    """A table behind a JDBC URL.

    Reads are split into ``num_partitions`` range queries on ``partition_column`` when
    given (a numeric, date or timestamp column), so a large table is not read by one
    connection. Writes use the JDBC batch insert with ``batch_size`` rows per round trip.
    """

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: str | None = None
    upper_bound: str | None = None
    num_partitions: int = 8
    batch_size: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if self.partition_column:
            reader = (
                reader.option("partitionColumn", self.partition_column)
                .option("lowerBound", self.lower_bound)
                .option("upperBound", self.upper_bound)
                .option("numPartitions", str(self.num_partitions))
            )
        return reader.load()

    def append(self, df: DataFrame) -> None:
        writer = (
            df.write.format("jdbc")
            .mode("append")
            .option("url", self.url)
            .option("dbtable", self.table)
            .option("batchsize", str(self.batch_size))
        )
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()


@dataclass
class ParquetStore:
    """A table kept as a folder of Parquet files; appends add files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)
