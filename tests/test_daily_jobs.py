"""Daily jobs: results against reference SQL, re-runs, resumes and store syncs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from spikewatch.plans import archive as A
from spikewatch.plans import daily as D
from spikewatch.sources.relational import ParquetStore
from tests.compare import assert_same_rows

CASES = [
    ("baseline_refresh", D.BASELINE_REFRESH_SQL),
    ("baseline_backfill", D.BASELINE_BACKFILL_SQL),
    ("relational_store_sync", D.RELATIONAL_STORE_SYNC_SQL),
    ("daily_post_analytics", D.DAILY_POST_ANALYTICS_SQL),
    ("daily_backfill", D.DAILY_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(D, name)(spark, folder), folder, sql)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rerun_replaces_a_day(spark, sf001):
    root = tempfile.mkdtemp(prefix="daily-")
    lo, hi = D.archive_date_range(spark, sf001)
    first = _sorted(D.daily_post_analytics(spark, sf001, hi, root))
    D.daily_post_analytics(spark, sf001, lo, root)
    again = _sorted(D.daily_post_analytics(spark, sf001, hi, root))
    assert first == again
    for sub in ("flat_posts", "daily_mentions", "challenge_engagement"):
        days = {r.date for r in spark.read.parquet(f"{root}/{sub}").select("date").distinct().collect()}
        assert days == {lo, hi}
    mentions = spark.read.parquet(f"{root}/daily_mentions").where(F.col("date") == hi)
    want = A.daily_mentions(spark, sf001).where(F.col("date") == hi)
    assert _sorted(mentions.select("date", "word", "mentions")) == _sorted(want)


def test_backfill_resumes_after_a_stop(spark, sf001):
    lo, hi = D.archive_date_range(spark, sf001)
    whole = tempfile.mkdtemp(prefix="backfill-")
    D.daily_backfill(spark, sf001, lo, hi, whole)
    resumed = tempfile.mkdtemp(prefix="backfill-")
    # A first run that covered only part of the range, then a rerun of the whole range.
    from datetime import timedelta

    D.daily_backfill(spark, sf001, lo, lo + timedelta(days=3), resumed, days_per_job=2)
    # A day left partly written: its posts written, its ledger entry missing.
    D.write_daily_outputs(spark, A.archive(spark, sf001).limit(5), [lo + timedelta(days=4)], resumed)
    out = D.daily_backfill(spark, sf001, lo, hi, resumed, days_per_job=5)
    assert out.count() == spark.read.parquet(f"{whole}/flat_posts").count()
    for sub in ("flat_posts", "daily_mentions", "challenge_engagement"):
        a = spark.read.parquet(f"{whole}/{sub}")
        b = spark.read.parquet(f"{resumed}/{sub}")
        assert _sorted(a) == _sorted(b.select(*a.columns))


def test_store_sync_is_idempotent(spark, sf001):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    spark.read.parquet(f"{sf001}/word_day_counts.parquet").write.parquet(path)
    store = ParquetStore(path)
    first = D.relational_store_sync(spark, sf001, "run-1", store=store).count()
    second = D.relational_store_sync(spark, sf001, "run-2", store=store)
    assert second.count() == first
    assert second.where(F.col("load_id") == "run-2").count() == 0
