"""The three jobs in sequence: each reads what the one before it wrote."""

import re
import tempfile
import time
from datetime import date, timedelta

from pyspark.sql import functions as F

from spikewatch.functions.timekeys import epoch_date
from spikewatch.operators import baselines as B
from spikewatch.plans import archive as A
from spikewatch.plans import daily as D
from spikewatch.plans import live_log as L
from spikewatch.sources.archive import read_archive
from spikewatch.sources.log import stream_log_table
from spikewatch.streaming import detector as S


def test_archive_to_flagged_window(spark, sf001):
    root = tempfile.mkdtemp(prefix="jobs-")
    A.archive(spark, sf001).withColumn("date", epoch_date("value.time_stamp")).where("date IS NOT NULL").write.partitionBy(
        "date"
    ).parquet(f"{root}/archive")
    archive = read_archive(spark, f"{root}/archive")
    days = [r["date"] for r in archive.select("date").distinct().collect()]
    D.write_daily_outputs(spark, archive, days, f"{root}/daily")
    D.write_baselines(D.read_daily_mentions(spark, f"{root}/daily"), f"{root}/baselines")
    query = S.start_detector(
        stream_log_table(spark, sf001, "post_log"), lambda s: D.read_baselines(s, f"{root}/baselines"),
        f"{root}/scored", f"{root}/checkpoint", available_now=True,
        settings=S.DetectorSettings(min_avg=0.0), pick_baseline=B.pick_stored_baseline,
    )
    query.awaitTermination()
    scored = {(r.word, r.window_start): r for r in S.final_scores(spark, f"{root}/scored").collect()}
    expected = {r.word: r for r in B.latest_per_word(A.rolling_baseline(spark, sf001)).collect()}
    assert any(r.is_outlier and r.avg_mentions > 0 for r in scored.values())
    for (word, _), row in scored.items():
        known = expected.get(word)
        assert abs(row.avg_mentions - (known.avg_mentions if known else 0)) < 1e-9


def test_one_day_is_read_from_its_own_folder(spark, sf001, capsys):
    root = tempfile.mkdtemp(prefix="day-") + "/archive"
    A.archive(spark, sf001).withColumn("date", epoch_date("value.time_stamp")).write.partitionBy("date").parquet(root)
    day = D.archive_date_range(spark, sf001)[1]
    posts = D.posts_of_days(read_archive(spark, root), [day])
    assert posts.count() == A.post_flatten(spark, sf001).where(F.col("date") == day).count()
    posts.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*date#\d+ = " + str(day), plan), plan


def test_days_that_lose_their_rows_are_emptied(spark, sf001):
    root = tempfile.mkdtemp(prefix="rerun-")
    day = D.archive_date_range(spark, sf001)[1]
    D.write_daily_outputs(spark, A.archive(spark, sf001), [day], root)
    assert D.read_daily_mentions(spark, root).count() > 0
    D.write_daily_outputs(spark, A.archive(spark, sf001).where("false"), [day], root)
    for output in ("flat_posts", "daily_mentions", "challenge_engagement"):
        assert spark.read.parquet(f"{root}/{output}").count() == 0
    later = day + timedelta(days=400)
    assert D.daily_post_analytics(spark, sf001, later).count() == 0
    assert D.daily_backfill(spark, sf001, later, later + timedelta(days=1)).count() == 0


def test_newest_baselines_replace_the_others(spark):
    path = tempfile.mkdtemp(prefix="baselines-") + "/table"
    for word in ("old", "new"):
        D.write_baselines(spark.createDataFrame([(date(2026, 1, 1), word, 96)], "date date, word string, mentions bigint"), path)
    assert [(r.word, r.avg_mentions) for r in D.read_baselines(spark, path).collect()] == [("new", 1.0)]


def test_keyword_reports_under_another_system_zone(spark, sf001, monkeypatch):
    counted = {(r.word, r.s): r.mentions for r in L.window_mentions(spark, sf001).selectExpr(
        "word", "unix_seconds(window_start) s", "mentions").collect()}
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        series = L.keyword_window_series(spark, sf001).selectExpr("keyword", "unix_seconds(window_start) s", "mentions").collect()
        word = L.default_keyword(spark, sf001)
        lookup = L.keyword_lookup(spark, sf001, word).selectExpr("unix_seconds(window_start) s", "mentions").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert min(r.s for r in series) % 86400 == 0
    assert all(r.mentions == counted.get((r.keyword, r.s), 0) for r in series)
    assert all(r.mentions == counted.get((word, r.s), 0) for r in lookup)
    starts = [s for _, s in counted]
    assert sorted(r.s for r in lookup) == list(range(min(starts), max(starts) + 1, 900))
