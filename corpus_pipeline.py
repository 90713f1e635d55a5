"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns where each block of each document lies in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spikewatch.llm import decontamination, line_dedup, packing, simhash_dedup, site_quality
from spikewatch.llm.storage import stored
from spikewatch.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text, weighed with the record of their source, looks poor."""
    model = site_quality.train_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return site_quality.keep_good_documents(docs, model, host="source", path="lang")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document has already, exactly or but for a few letters."""
    return line_dedup.drop_repeated_lines(docs, edits=2)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates."""
    return simhash_dedup.keep_one_each(docs, shingle_words=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with up to a fifth of its words edited."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"), similarity=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2048."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], length=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
