"""Edges: the archive day scan, the console sink, the leaderboard sort and the CLI."""

import tempfile

from pyspark.sql import functions as F

from spikewatch import cli
from spikewatch.functions.timekeys import epoch_date
from spikewatch.operators.engagement import leaderboard
from spikewatch.plans import archive as A
from spikewatch.plans import streams as ST
from spikewatch.plans.daily import read_baselines
from spikewatch.sources.archive import read_archive_day
from spikewatch.sources.log import stream_log_table
from spikewatch.streaming.topics import start_console


def test_archive_day_scan_prunes_partitions(spark, sf0001):
    run = tempfile.mkdtemp(prefix="archive-")
    paths = ST.run_detector(spark, sf0001, run)
    days = [r.date for r in spark.read.parquet(paths["archive"]).select("date").distinct().collect() if r.date]
    day = sorted(days)[0]
    one = read_archive_day(spark, paths["archive"], day)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan
    assert one.where(F.col("date") != day).count() == 0
    assert one.count() > 0


def test_console_sink_runs(spark, sf0001):
    q = start_console(stream_log_table(spark, sf0001, "post_log").select("kafka_offset"), "append",
                      rows=1, available_now=True)
    q.awaitTermination()
    assert q.lastProgress is not None


def test_leaderboard_order(spark, sf001):
    rows = leaderboard(A.challenge_engagement_fused(spark, sf001), "challenge_name").collect()
    totals = [r.total_engagement for r in rows if r.total_engagement is not None]
    assert totals == sorted(totals, reverse=True)


def test_cli_daily_then_baselines(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cli-")
    posts = A.archive(spark, sf0001).withColumn("date", epoch_date("value.time_stamp"))
    posts.write.partitionBy("date").parquet(f"{root}/archive")
    day = posts.agg(F.max("date")).first()[0]
    cli.main(["daily", "--archive", f"{root}/archive", "--day", str(day), "--out", f"{root}/daily"])
    cli.main(["baselines", "--daily", f"{root}/daily", "--out", f"{root}/baselines"])
    words = A.daily_mentions(spark, sf0001).where(F.col("date") == day).count()
    assert read_baselines(spark, f"{root}/baselines").count() == words > 0
