"""The three jobs as the loop they form, and the daily tables published as one.

The archive writer keeps the posts of the log, the daily job counts their words, the baseline job
learns from the counts, and the detector scores new windows with what it learned. Everything lies
below one ``root``, and each job reads only what the one before it wrote. Running a job again
replaces its output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.text import distinct_tokens
from spikewatch.functions.timekeys import epoch_date
from spikewatch.operators import baselines as B
from spikewatch.operators import engagement as E
from spikewatch.operators import mentions as M
from spikewatch.operators import posts as P
from spikewatch.operators import spikes as S
from spikewatch.plans import archive as A
from spikewatch.plans import daily as D
from spikewatch.session import scratch_folder
from spikewatch.sources.archive import read_archive
from spikewatch.sources.log import stream_log_table
from spikewatch.sources.published import Publication
from spikewatch.streaming import detector as R

SCORED = ["word", "window_start", "window_end", "mentions", "baseline_date", "avg_mentions", "std_mentions", "is_outlier"]


def start_archive(log: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Archive the posts of a message stream below ``root``; ``trigger`` as for the detector."""
    return R.start_archive(log, f"{root}/archive", f"{root}/rejects", f"{root}/checkpoints/archive", **trigger)


def start_detector(log: DataFrame, root: str, **trigger) -> StreamingQuery:
    """Score a message stream with the latest baselines below ``root``, from the first ones that appear."""
    return R.start_detector(
        log, lambda spark: D.read_baselines(spark, f"{root}/baselines"), f"{root}/scored", f"{root}/checkpoints/detector",
        pick_baseline=B.pick_stored_baseline, **trigger,
    )


def close_days(spark: SparkSession, root: str, days: list[date]) -> None:
    """Run the daily job for ``days`` of the archive, then renew the baselines."""
    D.write_daily_outputs(spark, read_archive(spark, f"{root}/archive"), days, f"{root}/daily")
    D.write_baselines(D.read_daily_mentions(spark, f"{root}/daily"), f"{root}/baselines")


def add_history(archive: DataFrame, root: str) -> None:
    """Put older archived posts beside those that the archive writer adds, replacing an earlier import."""
    posts = archive.where("value IS NOT NULL").select("ingest_date", "value", epoch_date("value.time_stamp").alias("date"))
    (
        posts.withColumn("batch_id", F.lit(-1)).hint("rebalance", "date").write.mode("overwrite")
        .partitionBy("date", "batch_id").option("partitionOverwriteMode", "dynamic").parquet(f"{root}/archive")
    )


def closed_loop_detection(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive the live log, count words daily, renew the baselines, and score each live day by the days before it.

    Earlier days of the log are history for later ones, and no score depends on its own day's totals.
    Another run with the same ``root`` takes up where the last one stopped and repeats nothing.
    """
    root = root or scratch_folder(spark, "loop")
    add_history(A.archive(spark, folder), root)
    start_archive(stream_log_table(spark, folder, "post_log"), root, available_now=True).awaitTermination()
    archive = spark.read.parquet(f"{root}/archive")
    # One row for each day.
    close_days(spark, root, sorted(r["date"] for r in archive.select("date").distinct().collect() if r["date"]))
    live = P.post_tokens(archive.where("batch_id >= 0"))
    counts = M.window_mentions(live, with_date_parts=False)
    return S.score_by_earlier_days(counts, D.read_baselines(spark, f"{root}/baselines")).select(*SCORED)


#: Daily tables by the kind of name they count, with the flat posts' column.
ENGAGEMENT_KINDS = {"challenge": "challenge_name", "author": "user_id", "track": "music_id", "musician": "musician_name"}


def publish_daily_tables(archive: DataFrame, publication: Publication) -> None:
    """Write the flat posts, and daily totals per word, challenge, author, track and musician, as one new version.

    The posts are written first, and the totals are made from them, so the archive is read once.
    """
    spark = archive.sparkSession

    def write(slot: str) -> None:
        P.flatten_posts(archive).write.mode("overwrite").parquet(f"{slot}/posts")
        posts = spark.read.parquet(f"{slot}/posts")
        words = posts.where("text IS NOT NULL").select("post_id", "date", F.explode(distinct_tokens("text")).alias("word"))
        totals = {"word": M.daily_mentions(words).toDF("date", "name", "total")}
        for kind, column in ENGAGEMENT_KINDS.items():
            totals[kind] = E.daily_engagement(posts, column).toDF("date", "name", "total")
        for kind, total in totals.items():
            total.write.mode("overwrite").parquet(f"{slot}/{kind}")

    publication.publish(spark, write)


def end_of_day_publish(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish all daily tables together and read the totals back: ``date, kind, name, total``."""
    publication = Publication(output or scratch_folder(spark, "daily-tables"))
    publish_daily_tables(A.archive(spark, folder), publication)
    kinds = [publication.read(spark, kind).select("date", F.lit(kind).alias("kind"), "name", "total") for kind in ("word", *ENGAGEMENT_KINDS)]
    tables = kinds[0]
    for table in kinds[1:]:
        tables = tables.union(table)
    return tables


# Daily totals of every kind of name, in one table.
END_OF_DAY_PUBLISH_SQL = f"""
SELECT date, 'word' AS kind, word AS name, mentions AS total FROM ({A.DAILY_MENTIONS_SQL})
UNION ALL SELECT date, 'challenge', challenge_name, total_engagement FROM ({A.CHALLENGE_ENGAGEMENT_FUSED_SQL})
UNION ALL SELECT date, 'author', user_id, total_engagement FROM ({A.AUTHOR_ENGAGEMENT_SQL})
UNION ALL SELECT date, 'track', music_id, total_engagement FROM ({A.MUSIC_ENGAGEMENT_SQL})
UNION ALL SELECT date, 'musician', musician_name, total_engagement FROM ({A.MUSICIAN_ENGAGEMENT_SQL})
"""
