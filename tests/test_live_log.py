"""Live-log reports against a brute-force model of the detector."""

import json
from datetime import timedelta

import pytest

from spikewatch.plans import live_log as L
from spikewatch.plans import stored as S
from spikewatch.operators import messages as G
from tests import brute
from tests.compare import duck_rows


@pytest.fixture(scope="module")
def model(sf001):
    posts = brute.log_posts(sf001)
    rows = brute.token_rows(posts)
    return {"posts": posts, "rows": rows, "windows": brute.window_counts(rows)}


def test_payload_partition(spark, sf001):
    n = len(brute.table(sf001, "post_log"))
    accepted = L.payload_normalize(spark, sf001).where("accepted").count()
    rejected = L.payload_rejects(spark, sf001).count()
    assert accepted + rejected == n
    assert L.payload_rejects(spark, sf001).where("reason IS NULL OR reason = ''").count() == 0


def test_accepts_like_model(spark, sf001, model):
    assert L.payload_normalize(spark, sf001).where("accepted").count() == len(model["posts"])


def test_window_mentions(spark, sf001, model):
    got = {(r.word, r.window_start): r for r in L.window_mentions(spark, sf001).collect()}
    want = model["windows"]
    assert set(got) == set(want)
    for key, ids in want.items():
        r = got[key]
        assert r.mentions == len(ids)
        assert r.window_end == r.window_start + timedelta(minutes=15)
        end = r.window_end
        assert (r.end_year, r.end_month, r.end_day) == (end.year, end.month, end.day)


def test_window_ids_sorted(spark, sf001, model):
    for r in L.window_mentions_with_ids(spark, sf001).collect():
        assert r.ids == sorted(model["windows"][(r.word, r.window_start)])
        assert len(r.ids) == r.mentions


def test_spike_scores(spark, sf001, model):
    cols, rows = duck_rows(sf001, S.BASELINE_LATEST_SQL)
    base = {r[cols.index("word")]: (r[cols.index("avg_mentions")], r[cols.index("std_mentions")]) for r in rows}
    got = {(r.word, r.window_start): r for r in L.spike_scores(spark, sf001).collect()}
    assert len(got) == len(model["windows"])
    flagged = 0
    for (word, start), ids in model["windows"].items():
        avg, std = base.get(word, (0.0, 0.0))
        r = got[(word, start)]
        assert r.avg_mentions == pytest.approx(avg) and r.std_mentions == pytest.approx(std)
        assert r.is_outlier == brute.flag(len(ids), avg, std)
        flagged += r.is_outlier
    assert L.spike_alerts(spark, sf001).count() == flagged


def test_closed_windows(spark, sf001, model):
    latest = max(sec for _, sec, _ in model["rows"] if sec is not None)
    horizon = brute.EPOCH + timedelta(seconds=latest) - timedelta(minutes=15)
    want = {k for k in model["windows"] if k[1] + timedelta(minutes=15) <= horizon}
    got = {(r.word, r.window_start) for r in L.closed_window_mentions(spark, sf001).collect()}
    assert got == want


def test_keyword_lookup_fills_zeros(spark, sf001, model):
    word = L.default_keyword(spark, sf001)
    rows = L.keyword_lookup(spark, sf001, word).collect()
    starts = [k[1] for k in model["windows"]]
    n = int((max(starts) - min(starts)).total_seconds() // 900) + 1
    assert len(rows) == n
    for r in rows:
        assert r.mentions == len(model["windows"].get((word, r.window_start), []))
    assert all(r.mentions == 0 for r in L.keyword_lookup(spark, sf001, "no such word here").collect())


def test_counts_messages_round_trip(spark, sf001):
    counts = L.window_mentions_with_ids(spark, sf001)
    msgs = G.encode_counts(counts).selectExpr(
        "0 AS kafka_partition", "CAST(0 AS BIGINT) AS kafka_offset", "current_timestamp() AS kafka_ts",
        "'word_counts' AS topic", "key", "CAST(value AS BINARY) AS value",
    )
    back = G.decode_counts(msgs).select("word", "window_start", "window_end", "ids", "mentions")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))


def test_stats_messages_round_trip(spark, sf001):
    stats = L.word_lifetime_stats(spark, sf001)
    msgs = G.encode_stats(stats)
    for r in msgs.limit(50).collect():
        body = json.loads(r.value)
        assert set(body) == {"latest_endtime", "avg_mentions", "std_mentions"}
    framed = msgs.selectExpr(
        "0 AS kafka_partition", "CAST(0 AS BIGINT) AS kafka_offset", "current_timestamp() AS kafka_ts",
        "'word_stats' AS topic", "key", "CAST(value AS BINARY) AS value",
    )
    back = G.decode_stats(framed).select("word", "latest_endtime", "avg_mentions", "std_mentions")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, stats.collect()), key=str)


def test_keyword_series_zero_filled(spark, sf001):
    series = L.keyword_window_series(spark, sf001)
    subs = spark.read.parquet(f"{sf001}/keywords.parquet").where("active").select("brand", "keyword").distinct().count()
    lo, hi = L.log_day_bounds(spark, sf001)
    assert series.count() == subs * int((hi - lo).total_seconds() // 900)


def test_keyword_alerts_are_the_subscribed_part_of_all_alerts(spark, sf001):
    subs = {(r.brand, r.keyword) for r in spark.read.parquet(f"{sf001}/keywords.parquet").where("active").collect()}
    alerts = L.spike_alerts(spark, sf001).collect()
    want = [(b, k, r.window_start, r.mentions, r.threshold) for b, k in subs for r in alerts if r.word == k]
    assert sorted(map(tuple, L.keyword_alerts(spark, sf001).collect())) == sorted(want)
