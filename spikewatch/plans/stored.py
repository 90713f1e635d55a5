"""Reports over stored tables appended by past runs: baselines and daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators import baselines as B
from spikewatch.sources.tables import read_table


def baseline_latest(spark: SparkSession, folder: str, cutoff: date | str | None = None) -> DataFrame:
    """Per word, the most recent stored baseline on or before ``cutoff`` (if given)."""
    return B.pick_stored_baseline(read_table(spark, folder, "word_baselines"), "latest", cutoff)


def baseline_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the oldest stored baseline row, for scoring under the oldest-row rule."""
    return B.pick_stored_baseline(read_table(spark, folder, "word_baselines"), "earliest")


# Latest stored baseline per word; ties to the latest run, then larger values.
BASELINE_LATEST_SQL = """
SELECT date, word, coalesce(avg_mentions, 0.0) AS avg_mentions, coalesce(std_mentions, 0.0) AS std_mentions
FROM word_baselines WHERE date IS NOT NULL AND word IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY date DESC, computed_at DESC NULLS LAST,
                           avg_mentions DESC NULLS LAST, std_mentions DESC NULLS LAST) = 1
"""

# Oldest stored baseline per word; ties to the latest run, then larger values.
BASELINE_EARLIEST_SQL = """
SELECT date, word, coalesce(avg_mentions, 0.0) AS avg_mentions, coalesce(std_mentions, 0.0) AS std_mentions
FROM word_baselines WHERE date IS NOT NULL AND word IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY date ASC, computed_at DESC NULLS LAST,
                           avg_mentions DESC NULLS LAST, std_mentions DESC NULLS LAST) = 1
"""
