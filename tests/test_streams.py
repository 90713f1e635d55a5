"""Streaming jobs over the whole log equal their batch counterparts."""

from pyspark.sql import functions as F

from spikewatch.operators import baselines as B
from spikewatch.operators import spikes as S
from spikewatch.plans import live_log as L
from spikewatch.plans import streams as ST
from spikewatch.streaming.sinks import last_per_key
from tests import brute


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_detector_equals_batch_scores(spark, sf0001):
    stream = ST.stream_spike_detector(spark, sf0001)
    batch = L.spike_scores(spark, sf0001)
    _same(stream.drop("end_year", "end_month", "end_day"), batch)
    parts = L.window_mentions(spark, sf0001).select("word", "window_start", "end_year", "end_month", "end_day")
    _same(stream.select("word", "window_start", "end_year", "end_month", "end_day"), parts)


def test_keyword_stream_equals_batch_join(spark, sf0001):
    stream = ST.keyword_alert_stream(spark, sf0001)
    subs = S.active_subscriptions(spark.read.parquet(f"{sf0001}/keywords.parquet"))
    batch = S.match_subscriptions(subs, L.spike_scores(spark, sf0001)).select(*stream.columns)
    _same(stream, batch)


def test_publisher_last_messages_equal_counts(spark, sf0001):
    published = ST.window_counts_publish(spark, sf0001)
    _same(published, L.window_mentions_with_ids(spark, sf0001))


def test_archive_holds_each_accepted_message_once(spark, sf0001):
    archived = ST.archive_ingest_stream(spark, sf0001)
    assert archived.count() == len(brute.log_posts(sf0001))
    assert archived.where(F.col("date") != F.to_date(F.timestamp_seconds(F.floor("value.time_stamp")))).count() == 0


def test_all_stream_join_keeps_every_emitted_window_once_or_more(spark, sf0001):
    joined = ST.all_stream_detector(spark, sf0001)
    windows = L.window_mentions(spark, sf0001).select("word", "window_start")
    assert joined.select("word", "window_start").distinct().exceptAll(windows).count() == 0
    matched = joined.where(F.col("latest_endtime").isNotNull())
    bad = matched.where(
        (F.col("latest_endtime") > F.col("window_end"))
        | (F.col("latest_endtime") < F.col("window_end") - F.expr("INTERVAL 30 MINUTES"))
    )
    assert bad.count() == 0


def test_detector_accepts_empty_baselines(spark, sf0001):
    import tempfile

    from spikewatch.sources.log import stream_log_table
    from spikewatch.streaming import detector as D

    run = tempfile.mkdtemp(prefix="empty-baselines-")
    empty = spark.createDataFrame([], "word string, date date, avg_mentions double, std_mentions double")
    q = D.start_detector(
        stream_log_table(spark, sf0001, "post_log"), lambda s: empty, f"{run}/scored", f"{run}/chk",
        available_now=True,
    )
    q.awaitTermination()
    scored = D.final_scores(spark, f"{run}/scored")
    assert scored.count() == L.window_mentions(spark, sf0001).count()
    assert scored.where("avg_mentions != 0 OR std_mentions != 0 OR is_outlier != 0").count() == 0


def test_word_statistics_survive_restarts_and_corrections(spark, sf0001):
    import tempfile

    from spikewatch.operators import messages as G
    from spikewatch.sources.log import stream_log_copy
    from spikewatch.streaming import all_stream as AS
    from spikewatch.streaming.topics import FolderTopic

    run = tempfile.mkdtemp(prefix="statistics-")
    counts, stats = FolderTopic(f"{run}/counts", "counts"), FolderTopic(f"{run}/stats", "stats")
    log = spark.read.parquet(f"{sf0001}/post_log.parquet")
    # Both parts hold posts of the same windows, so the second corrects totals of the first.
    for part in range(2):
        log.where(F.pmod("kafka_offset", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{run}/log")
        AS.start_counter(stream_log_copy(spark, f"{run}/log", 1), counts, f"{run}/c1", available_now=True).awaitTermination()
        AS.start_statistician(spark, counts, stats, f"{run}/c2", available_now=True, max_files=3).awaitTermination()
    final = AS.read_final_counts(spark, counts)
    want = {r.word: r for r in B.lifetime_stats(final).collect()}
    decoded = G.decode_stats(stats.read(spark), topic=None).withColumnRenamed("kafka_offset", "batch_id")
    got = {r.word: r for r in last_per_key(decoded, ["word"]).collect()}
    assert set(got) == set(want)
    for word, r in want.items():
        assert got[word].latest_endtime == r.latest_endtime and abs(got[word].avg_mentions - r.avg_mentions) < 1e-9
        assert (got[word].std_mentions is None) == (r.std_mentions is None)
        assert r.std_mentions is None or abs(got[word].std_mentions - r.std_mentions) < 1e-9
    assert final.where("mentions > 1").count() > 0


def test_window_state_has_as_many_parts_as_asked(spark, sf0001, tmp_path):
    from spikewatch.sources.log import stream_log_table
    from spikewatch.streaming import changelog as C
    from spikewatch.streaming import detector as D

    before = spark.conf.get("spark.sql.shuffle.partitions")
    log, settings = stream_log_table(spark, sf0001, "post_log"), D.DetectorSettings(state_partitions=3)
    load = ST.stored_baseline_loader(sf0001)
    for query in (
        D.start_detector(
            log, load, f"{tmp_path}/scored", f"{tmp_path}/c1", settings, available_now=True,
            pick_baseline=ST.latest_stored,
        ),
        C.start_change_log(log, f"{tmp_path}/changes", f"{tmp_path}/c2", settings, available_now=True),
    ):
        query.awaitTermination()
        assert {p.stateOperators[0].numShufflePartitions for p in query.recentProgress} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    _same(D.final_scores(spark, f"{tmp_path}/scored"), ST.stream_spike_detector(spark, sf0001))
