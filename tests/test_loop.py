"""The three jobs as one loop, and daily tables published together."""

import math
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spikewatch.plans import archive as A
from spikewatch.plans import loop
from spikewatch.plans.daily import read_baselines
from spikewatch.sources.log import stream_log_copy
from spikewatch.sources.published import Publication
from spikewatch.functions.timekeys import utc_date
from spikewatch.streaming.detector import final_scores
from tests import brute
from tests.compare import assert_same_rows


def expected_scores(folder):
    """Every live window scored by its word's counts on earlier days of archive and log."""
    live = brute.token_rows(brute.log_posts(folder))
    rows = live + brute.token_rows([(None, r["value"]) for r in brute.table(folder, "post_archive") if r["value"]])
    days = defaultdict(dict)
    for (day, word), n in brute.daily_counter(rows).items():
        days[word][day] = n
    for (word, start), ids in brute.window_counts(live).items():
        earlier = sorted(d for d in days[word] if d < start.date())[-7:]
        counts = [days[word][d] for d in earlier]
        mean = sum(counts) / max(len(counts), 1)
        std = math.sqrt(sum((c - mean) ** 2 for c in counts) / (len(counts) - 1)) if len(counts) > 1 else 0.0
        yield (word, start), (len(ids), earlier[-1] if earlier else None, mean / 96, std / 96)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_live_days_are_scored_by_earlier_ones(spark, request, which):
    folder = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="loop-")
    first = loop.closed_loop_detection(spark, folder, root).collect()
    want = dict(expected_scores(folder))
    assert len(first) == len(want)
    for r in first:
        mentions, day, avg, std = want[r.word, r.window_start]
        assert (r.mentions, r.baseline_date) == (mentions, day)
        assert math.isclose(r.avg_mentions, avg, abs_tol=1e-12) and math.isclose(r.std_mentions, std, abs_tol=1e-9)
        assert r.is_outlier == brute.flag(r.mentions, r.avg_mentions, r.std_mentions)
    written = {t: spark.read.parquet(f"{root}/{t}").count() for t in ("archive", "daily/daily_mentions", "daily/flat_posts")}
    assert sorted(loop.closed_loop_detection(spark, folder, root).collect()) == sorted(first)
    assert written == {t: spark.read.parquet(f"{root}/{t}").count() for t in written}


def test_detector_starts_empty_and_takes_up_the_first_baselines(spark, sf0001):
    root = tempfile.mkdtemp(prefix="new-system-")
    posts = spark.read.parquet(f"{sf0001}/post_log.parquet").withColumn("day", utc_date("kafka_ts"))
    days = sorted(r.day for r in posts.select("day").distinct().collect())
    posts.where("false").drop("day").write.parquet(f"{root}/log")
    jobs = [start(stream_log_copy(spark, f"{root}/log"), root) for start in (loop.start_archive, loop.start_detector)]
    try:
        for day in days:
            posts.where(F.col("day") == day).drop("day").coalesce(1).write.mode("append").parquet(f"{root}/log")
            for job in jobs:
                job.processAllAvailable()
            if day == days[0]:
                assert final_scores(spark, f"{root}/scored").where("avg_mentions > 0").count() == 0
            loop.close_days(spark, root, [day])
    finally:
        for job in jobs:
            job.stop()
    scored = final_scores(spark, f"{root}/scored", ["word", "window_start", "baseline_date", "avg_mentions"])
    assert scored.where((F.col("baseline_date") == days[0]) & (F.to_date("window_start") == days[1]) & F.col("avg_mentions").isNotNull()).count() > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_published_tables_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(loop.end_of_day_publish(spark, folder), folder, loop.END_OF_DAY_PUBLISH_SQL)


def test_readers_see_whole_versions(spark, sf0001):
    tables = Publication(tempfile.mkdtemp(prefix="published-"))
    assert tables.read(spark, "word") is None
    posts = A.archive(spark, sf0001)
    loop.publish_daily_tables(posts, tables)
    words = tables.read(spark, "word").count()

    class Stopped(Exception):
        pass

    def half(slot):
        spark.range(3).write.mode("overwrite").parquet(f"{slot}/word")
        assert tables.read(spark, "word").count() == words  # as seen during the run
        raise Stopped

    for _ in range(4):  # more stops than slots
        with pytest.raises(Stopped):
            tables.publish(spark, half)
        assert tables.read(spark, "word").count() == words and tables.version(spark) == 1
    before = tables.read(spark, "word")
    loop.publish_daily_tables(posts.where("false"), tables)
    assert tables.read(spark, "word").count() == 0 and before.count() == words and tables.version(spark) == 2


def test_no_baselines_before_the_first_run(spark):
    assert read_baselines(spark, tempfile.mkdtemp(prefix="none-") + "/baselines").count() == 0
