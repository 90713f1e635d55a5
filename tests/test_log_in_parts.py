"""Streaming jobs over a log table that is a folder of files, not one file."""

import datetime as dt
import json

import pytest

from spikewatch.functions.schema import LOG_SCHEMA
from spikewatch.plans import streams as ST

NOON = dt.datetime(2024, 5, 1, 12, 0)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Tables with three posts, made up for these tests, in two log files."""
    folder = str(tmp_path_factory.mktemp("log-in-parts"))
    seconds = NOON.replace(tzinfo=dt.timezone.utc).timestamp()
    captions = ["new shoes", "shoes", "hats"]
    log = [
        (n, 0, NOON, "posts", None, json.dumps({"time_stamp": seconds, "itemInfos": {"id": f"p{n}", "text": text}}).encode())
        for n, text in enumerate(captions)
    ]
    for part in (log[:1], log[1:]):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/post_log.parquet")
    spark.createDataFrame(
        [("shoes", NOON.date(), 1.5, 0.1, NOON)],
        "word string, date date, avg_mentions double, std_mentions double, computed_at timestamp",
    ).write.parquet(f"{folder}/word_baselines.parquet")
    spark.createDataFrame([("acme", "shoes", True)], "brand string, keyword string, active boolean").write.parquet(
        f"{folder}/keywords.parquet"
    )
    return folder


def test_topics_carry_every_window(spark, tables):
    joined = ST.all_stream_detector(spark, tables).collect()
    assert {(r.word, r.mentions) for r in joined} == {("new", 1), ("shoes", 2), ("hats", 1)}


def test_keyword_alerts_find_their_windows(spark, tables):
    alerts = ST.keyword_alert_stream(spark, tables).collect()
    assert [(r.brand, r.keyword, r.mentions, r.is_outlier) for r in alerts] == [("acme", "shoes", 2, 1)]


def test_archive_takes_every_post(spark, tables):
    assert {r.value.itemInfos.id for r in ST.archive_ingest_stream(spark, tables).collect()} == {"p0", "p1", "p2"}


def test_detector_scores_every_window(spark, tables):
    scored = ST.stream_spike_detector(spark, tables).collect()
    assert {(r.word, r.mentions, r.is_outlier) for r in scored} == {("new", 1, 0), ("shoes", 2, 1), ("hats", 1, 0)}


def test_published_counts_name_their_posts(spark, tables):
    published = {r.word: r.ids for r in ST.window_counts_publish(spark, tables).collect()}
    assert published == {"new": ["p0"], "shoes": ["p0", "p1"], "hats": ["p2"]}


def test_a_stream_uses_all_cores_for_one_file(spark, tables):
    from spikewatch.operators.posts import read_payloads
    from spikewatch.sources.log import stream_log_table

    parts = []
    payloads = read_payloads(stream_log_table(spark, tables, "post_log"))
    query = payloads.writeStream.foreachBatch(lambda batch, _: parts.append(batch.rdd.getNumPartitions()))
    query.trigger(availableNow=True).start().awaitTermination()
    assert parts == [spark.sparkContext.defaultParallelism]
