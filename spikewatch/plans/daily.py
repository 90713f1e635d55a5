"""Daily batch jobs: per-day post analytics, resumable backfills, baseline refreshes and
the relational store sync.

Outputs are Parquet folders partitioned by ``date``: a run replaces exactly the days it
computes, also those that have no rows any more, and leaves every other day alone. So
re-running a day never duplicates it and days can run in any order.

The jobs hand over to each other: the daily job reads the archive that the streaming writer
keeps, the baseline job reads the daily mentions, and the detector reads the newest baselines.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.functions.text import distinct_tokens
from spikewatch.functions.timekeys import epoch_date
from spikewatch.operators import baselines as B
from spikewatch.operators import engagement as E
from spikewatch.operators import mentions as M
from spikewatch.operators import posts as P
from spikewatch.plans import archive as A
from spikewatch.session import materialize, scratch_folder
from spikewatch.sources.published import Publication
from spikewatch.sources.relational import ParquetStore
from spikewatch.sources.tables import read_table

LEDGER_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("finished_at", T.TimestampType())]
)
BASELINES = "word_baselines"
BASELINE_SCHEMA = "date date, word string, avg_mentions double, std_mentions double, computed_at timestamp"


def _as_date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(d)


def _write_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def _replace_days(df: DataFrame, dated: DataFrame, path: str, days: list[date]) -> None:
    """Write ``df``, replacing all of ``days``; ``dated`` has a row for every date in ``df``."""
    _write_days(df, path)
    filled = {r["date"] for r in dated.select("date").distinct().collect()}
    for day in set(days) - filled:
        # An empty file takes the place of whatever an earlier run found for the day.
        df.where(F.lit(False)).drop("date").write.mode("overwrite").parquet(f"{path}/date={day}")


def _outputs(root: str) -> dict[str, str]:
    return {
        "posts": f"{root}/flat_posts",
        "mentions": f"{root}/daily_mentions",
        "challenges": f"{root}/challenge_engagement",
        "ledger": f"{root}/_finished_days",
    }


def posts_of_days(archive: DataFrame, days: list[date]) -> DataFrame:
    """Flat posts of ``days``. An archive partitioned by ``date`` is read for those days only."""
    in_days = F.col("date").isin(*[F.lit(d) for d in days])
    return P.flatten_posts(archive.where(in_days) if "date" in archive.columns else archive).where(in_days)


def write_posts(archive: DataFrame, days: list[date], root: str) -> None:
    """Write the flat posts of ``days``, in one pass over the archive however many days there are."""
    flat = posts_of_days(archive, days)
    _replace_days(flat, flat, _outputs(root)["posts"], days)


def write_totals(spark: SparkSession, days: list[date], root: str) -> None:
    """Write the word mentions and challenge engagement of ``days`` from their flat posts alone."""
    paths = _outputs(root)
    flat = spark.read.parquet(paths["posts"]).where(F.col("date").isin(*[F.lit(d) for d in days]))
    tokens = flat.where("post_id IS NOT NULL AND text IS NOT NULL").select(
        "post_id", "date", F.explode(distinct_tokens(F.col("text"))).alias("word")
    )
    _replace_days(M.daily_mentions(tokens), tokens, paths["mentions"], days)
    _replace_days(E.daily_engagement(flat, "challenge_name"), flat, paths["challenges"], days)


def write_daily_outputs(spark: SparkSession, archive: DataFrame, days: list[date], root: str) -> None:
    """Compute and write the three daily outputs for ``days``."""
    write_posts(archive, days, root)
    write_totals(spark, days, root)


def _read_days(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    return spark.read.parquet(path).where(F.col("date").between(F.lit(first), F.lit(last)))


def daily_post_analytics(
    spark: SparkSession, folder: str, day: date | str | None = None, output_root: str | None = None
) -> DataFrame:
    """For one event day (default: the last archived day), write the day's flat posts,
    daily word mentions and fused challenge engagement, replacing any earlier run of that
    day, and return the day's flat posts."""
    day = _as_date(day) if day is not None else A.last_archive_date(spark, folder)
    root = output_root or scratch_folder(spark, "daily")
    write_daily_outputs(spark, A.archive(spark, folder), [day], root)
    return _read_days(spark, _outputs(root)["posts"], day, day).select(*P.FLAT_POST_COLUMNS)


def _finished_days(spark: SparkSession, ledger: str) -> set[date]:
    try:
        return {r["date"] for r in spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select("date").distinct().collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def archive_date_range(spark: SparkSession, folder: str) -> tuple[date, date]:
    """First and last event date in the archive (one scalar aggregate)."""
    row = A.archive(spark, folder).agg(
        F.min(epoch_date(F.col("value.time_stamp"))).alias("lo"),
        F.max(epoch_date(F.col("value.time_stamp"))).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def daily_backfill(
    spark: SparkSession,
    folder: str,
    first: date | str | None = None,
    last: date | str | None = None,
    output_root: str | None = None,
    days_per_job: int = 7,
) -> DataFrame:
    """Run the daily analytics for every day from ``first`` to ``last`` (default: the
    archive's whole event-date range) and return the flat posts of the range.

    Finished days are recorded in a ledger next to the outputs. A rerun with the same
    parameters skips them and redoes any day that was left partly written, which the
    dynamic partition overwrite replaces. The archive is read once for all open days; the
    totals then follow from the written posts, ``days_per_job`` days at a time.
    """
    if first is None or last is None:
        lo, hi = archive_date_range(spark, folder)
        first, last = first or lo, last or hi
    if first is None or last is None:  # an archive without dated posts
        return P.flatten_posts(A.archive(spark, folder)).where(F.lit(False))
    first, last = _as_date(first), _as_date(last)
    root = output_root or scratch_folder(spark, "backfill")
    paths = _outputs(root)
    done = _finished_days(spark, paths["ledger"])
    todo = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [d for d in todo if d not in done]
    archive = A.archive(spark, folder)
    if todo:
        write_posts(archive, todo, root)
    for i in range(0, len(todo), days_per_job):
        chunk = todo[i : i + days_per_job]
        write_totals(spark, chunk, root)
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(d, now) for d in chunk], LEDGER_SCHEMA).write.mode("append").parquet(paths["ledger"])
    if first > last:
        return P.flatten_posts(archive).where(F.lit(False))
    return _read_days(spark, paths["posts"], first, last).select(*P.FLAT_POST_COLUMNS)


def write_baselines(daily: DataFrame, output: str) -> None:
    """Compute rolling baselines from ``date, word, mentions`` and make them the current ones.

    Readers see them once they are complete, so a running detector never meets a half-written table.
    """
    rows = B.rolling_baselines(daily).withColumn("computed_at", F.current_timestamp())
    Publication(output).publish(daily.sparkSession, lambda slot: rows.write.mode("overwrite").parquet(f"{slot}/{BASELINES}"))


def read_baselines(spark: SparkSession, path: str) -> DataFrame:
    """The current baselines: ``date, word, avg_mentions, std_mentions, computed_at``; none before the first run."""
    table = Publication(path).read(spark, BASELINES)
    return spark.createDataFrame([], BASELINE_SCHEMA) if table is None else table


def read_daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The word counts that the daily job wrote below ``root``."""
    return spark.read.parquet(_outputs(root)["mentions"]).select("date", "word", "mentions")


def baseline_refresh(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rebuild rolling baselines from the stored daily counts (cleaned of replays and
    gaps), make them the current baseline table and return them."""
    output = output or f"{scratch_folder(spark, 'baselines')}/word_baselines"
    write_baselines(B.clean_stored_counts(read_table(spark, folder, "word_day_counts")), output)
    return read_baselines(spark, output).select(*B.BASELINE_COLUMNS)


def merged_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily counts with every date the archive covers replaced by the archive's
    own counts. The archive's dates are few (one row per day), so the anti-join that
    drops the replaced dates is cheap."""
    stored = B.clean_stored_counts(read_table(spark, folder, "word_day_counts"))
    rebuilt = A.daily_mentions(spark, folder)
    rebuilt_dates = rebuilt.select("date").distinct()
    return stored.join(rebuilt_dates, "date", "left_anti").unionByName(rebuilt)


def baseline_backfill(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Merge stored and rebuilt daily counts, upsert the merged counts by date, and write
    baselines recomputed over the merged history."""
    root = output_root or scratch_folder(spark, "baseline-backfill")
    counts_path, baselines_path = f"{root}/daily_counts", f"{root}/word_baselines"
    # A few files for each date, rather than one from every task; a large date is split.
    _write_days(merged_daily_counts(spark, folder).hint("rebalance", "date"), counts_path)
    merged = spark.read.parquet(counts_path)
    B.rolling_baselines(merged).write.mode("overwrite").parquet(baselines_path)
    return spark.read.parquet(baselines_path).select(*B.BASELINE_COLUMNS)


SYNC_SCHEMA = "date date, load_id string, finished boolean"


def _synced_dates(spark: SparkSession, ledger: str) -> dict[date, tuple[str, bool]]:
    """The load that took up each date, and whether it finished it."""
    try:
        rows = spark.read.schema(SYNC_SCHEMA).parquet(ledger)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = rows.groupBy("date").agg(F.max_by("load_id", "finished").alias("load_id"), F.max("finished").alias("finished"))
    return {r["date"]: (r["load_id"], r["finished"]) for r in latest.collect()}  # one row for each date


def sync_daily_counts(spark: SparkSession, store, new_counts: DataFrame, run_id: str, ledger: str) -> None:
    """Append ``new_counts`` (``date, word, mentions``) for the dates the store lacks.

    Dates already present are left untouched, so running the same sync again adds nothing. The
    ``ledger`` folder notes each date before its rows are appended and again after. A date that a
    stopped run left half appended is completed by the next one: only the rows that are missing are
    added, under the load that began it.
    """
    known = _synced_dates(spark, ledger)
    begun = {day: load for day, (load, finished) in known.items() if not finished}
    # Dates are few: one row for each day.
    present = {r["date"] for r in store.read(spark).select("date").distinct().collect()} - set(begun)
    wanted = {r["date"] for r in new_counts.select("date").distinct().collect()}
    loads = [(day, begun.get(day, run_id)) for day in sorted(wanted - present)]
    if not loads:
        return

    def note(finished: bool) -> None:
        rows = spark.createDataFrame([(*load, finished) for load in loads], SYNC_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(ledger)

    note(False)
    rows = new_counts.join(F.broadcast(spark.createDataFrame(loads, "date date, load_id string")), "date").select(
        "date", "word", F.col("mentions").cast("int").alias("total_mentions"), "load_id"
    )
    if begun:
        stored = store.read(spark).where(F.col("date").isin(*[F.lit(d) for d in begun]))
        rows = materialize(rows.join(stored, ["date", "word", "load_id"], "left_anti"))
    store.append(rows)
    note(True)


def relational_store_sync(
    spark: SparkSession,
    folder: str,
    run_id: str | None = None,
    dates: list[date | str] | None = None,
    store=None,
    ledger: str | None = None,
) -> DataFrame:
    """Add daily word counts rebuilt from the archive to the relational store for the
    given dates it lacks (default: every archived date), and return the store's table.

    Without a ``store``, a Parquet store is started from the stored daily counts. Pass the same
    ``ledger`` folder in every run against one store, so that a run can complete what another began.
    """
    if store is None:
        store = ParquetStore(f"{scratch_folder(spark, 'store')}/word_day_counts")
        read_table(spark, folder, "word_day_counts").write.parquet(store.path)
    daily = A.daily_mentions(spark, folder)
    if dates is not None:
        daily = daily.where(F.col("date").isin(*[F.lit(_as_date(d)) for d in dates]))
    if run_id is None:
        lo, hi = archive_date_range(spark, folder)
        run_id = f"sync-{lo:%Y%m%d}-{hi:%Y%m%d}"
    sync_daily_counts(spark, store, materialize(daily), run_id, ledger or f"{scratch_folder(spark, 'ledger')}/dates")
    return store.read(spark).select("date", "word", "total_mentions", "load_id")


# Reference SQL (DuckDB dialect) over the same tables.

# Stored daily counts cleaned of replays: largest count per load, summed over loads.
CLEAN_STORED_COUNTS_SQL = """
SELECT date, word, sum(m) AS mentions FROM (
  SELECT date, word, load_id, max(total_mentions) AS m FROM word_day_counts
  WHERE date IS NOT NULL AND word IS NOT NULL AND total_mentions IS NOT NULL
  GROUP BY date, word, load_id
) GROUP BY date, word
"""

# Rolling baselines over the cleaned stored counts.
BASELINE_REFRESH_SQL = f"""
SELECT date, word,
       avg(mentions) OVER w / 96.0 AS avg_mentions,
       coalesce(stddev_samp(mentions) OVER w / 96.0, 0.0) AS std_mentions
FROM ({CLEAN_STORED_COUNTS_SQL})
WINDOW w AS (PARTITION BY word ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# Stored counts with archive dates replaced by archive counts, then rolling baselines.
BASELINE_BACKFILL_SQL = f"""
WITH a AS ({A.DAILY_MENTIONS_SQL}),
s AS ({CLEAN_STORED_COUNTS_SQL}),
m AS (
  SELECT date, word, mentions FROM s WHERE date NOT IN (SELECT DISTINCT date FROM a)
  UNION ALL SELECT date, word, mentions FROM a
)
SELECT date, word,
       avg(mentions) OVER w / 96.0 AS avg_mentions,
       coalesce(stddev_samp(mentions) OVER w / 96.0, 0.0) AS std_mentions
FROM m
WINDOW w AS (PARTITION BY word ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# The store after adding archive counts for every archived date it lacks.
RELATIONAL_STORE_SYNC_SQL = f"""
WITH a AS ({A.DAILY_MENTIONS_SQL}),
r AS (
  SELECT 'sync-' || strftime(min(DATE '1970-01-01' + CAST(floor(floor(value.time_stamp) / 86400) AS INTEGER)), '%Y%m%d')
         || '-' || strftime(max(DATE '1970-01-01' + CAST(floor(floor(value.time_stamp) / 86400) AS INTEGER)), '%Y%m%d') AS run_id
  FROM post_archive
)
SELECT date, word, total_mentions, load_id FROM word_day_counts
UNION ALL
SELECT date, word, CAST(mentions AS INTEGER), (SELECT run_id FROM r)
FROM a WHERE date NOT IN (SELECT DISTINCT date FROM word_day_counts WHERE date IS NOT NULL)
"""

# Flat posts of the last archived event day.
DAILY_POST_ANALYTICS_SQL = f"""
WITH f AS ({A.POST_FLATTEN_SQL})
SELECT * FROM f WHERE date = (SELECT max(date) FROM f)
"""

# Flat posts of every archived event day.
DAILY_BACKFILL_SQL = f"""
SELECT * FROM ({A.POST_FLATTEN_SQL}) WHERE date IS NOT NULL
"""
