"""Merging the small files of the archive."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spikewatch.functions.timekeys import epoch_date
from spikewatch.plans import archive as A
from spikewatch.sources.archive import copies, merged_days, read_archive, read_archive_day
from spikewatch.streaming import compaction
from spikewatch.streaming.compaction import compact_archive, listing


def write_batches(posts, path, first, last):
    """Posts as the archive writer leaves them: a folder for each day and micro-batch."""
    batch = F.monotonically_increasing_id() % (last - first + 1) + first
    posts.withColumn("date", epoch_date("value.time_stamp")).withColumn("batch_id", batch).write.mode("append").partitionBy(
        "date", "batch_id").parquet(path)


def rows(df):
    return Counter(map(str, df.select("ingest_date", "value", "date").collect()))


def sizes(spark, path):
    days = {}
    for r in copies(listing(spark), path, merged_days(spark, path)).select("date", "length").collect():
        days.setdefault(r.date, []).append(r.length)
    return days


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_compaction_keeps_every_row_while_posts_arrive(spark, request, which):
    posts = A.archive(spark, request.getfixturevalue(which)).select("ingest_date", "value")
    path = tempfile.mkdtemp(prefix="archive-") + "/posts"
    write_batches(posts, path, 0, 3)
    before = rows(spark.read.parquet(path))
    assert rows(read_archive(spark, path)) == before
    target = 60_000
    # The newest micro-batch may still be written, so it waits.
    assert compact_archive(spark, path, target) and merged_days(spark, path).last_batch == 2
    assert rows(read_archive(spark, path)) == before
    reader = read_archive(spark, path)
    write_batches(posts, path, 4, 5)
    assert compact_archive(spark, path, target, finished=5)
    doubled = Counter({row: 2 * n for row, n in before.items()})
    assert rows(read_archive(spark, path)) == doubled and rows(reader) == before
    for files in sizes(spark, path).values():
        assert len(files) == 1 or sum(sorted(files)[:2]) > target
    assert compact_archive(spark, path, target, finished=5) == 0
    day = max(d for d in merged_days(spark, path).folders if d)
    assert rows(read_archive_day(spark, path, day)) == rows(read_archive(spark, path).where(F.col("date") == day))


def test_a_stopped_compaction_changes_nothing_for_readers(spark, sf0001, monkeypatch):
    path = tempfile.mkdtemp(prefix="archive-") + "/posts"
    write_batches(A.archive(spark, sf0001).select("ingest_date", "value"), path, 0, 1)
    before = rows(read_archive(spark, path))
    monkeypatch.setattr(compaction, "MERGES_SCHEMA", "no schema")  # stops it between the copies and their list
    with pytest.raises(Exception):
        compact_archive(spark, path, finished=1)
    assert merged_days(spark, path).version == 0 and rows(read_archive(spark, path)) == before
    monkeypatch.undo()
    assert compact_archive(spark, path, finished=1) and rows(read_archive(spark, path)) == before
