"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import (
    decontamination,
    license_scan,
    line_dedup,
    packing,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    simhash_dedup,
    site_quality,
    toxicity,
    url_reputation,
    vector_clusters,
)
from spikewatch.sources.tables import read_table


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each block of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], length=2048
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, distance=3)


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifiers in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity of every document, learned from two thirds of the labels.

    ``held_out`` marks the documents whose labels the model may not see.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")


def site_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's section in its language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = site_quality.train_quality(docs, read_table(spark, folder, "labels"))
    return site_quality.judge_sites(docs, model, host="source", path="lang").select("doc_id", "_verdict.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents with at most a fifth of their words edited."""
    return decontamination.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), similarity=0.8
    )


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 20 words or more that an earlier document, or place, has already."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"), min_words=20)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed, by url rules and by the links between hosts."""
    return url_reputation.judge_pages(read_table(spark, folder, "pages"))


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier one within 2 edits."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"), edits=2)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids of every vector with 64 sound components, after 5 rounds."""
    members, centroids = vector_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=40, rounds=5)
    return vector_clusters.describe_clusters(members, centroids)


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without the 200-byte strings that occur more than once."""
    left = repeated_bytes.remove_repeated_strings(read_table(spark, folder, "documents"), length=200)
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
