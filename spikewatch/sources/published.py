"""Tables that are replaced as a whole, while others read them.

A publication is a folder with a few slots and a list of versions. A new version is written to the slot
that was used longest ago. Only then does a one-row file add it to the list, which makes all its tables
visible at once. Readers take the slot of the latest version listed. So they never see a table half
written, a writer that stops leaves the version before in place, and old versions make room for new ones.
One writer at a time; a reader may go on with its version until ``slots - 1`` newer ones are published.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Publication:
    path: str
    slots: int = 3

    def version(self, spark: SparkSession) -> int:
        """Number of the latest version, from 1; 0 before the first."""
        try:
            listed = spark.read.schema("version bigint").parquet(f"{self.path}/versions")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return listed.selectExpr("coalesce(max(version), 0)").first()[0]

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % self.slots}"

    def publish(self, spark: SparkSession, write: Callable[[str], None]) -> int:
        """Let ``write`` fill a folder with tables, overwriting what is there, then show them to readers."""
        version = self.version(spark) + 1
        write(self._slot(version))
        spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return version

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """``table`` as of the latest version; nothing before the first."""
        version = self.version(spark)
        return spark.read.parquet(f"{self._slot(version)}/{table}") if version else None
