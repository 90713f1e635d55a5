"""Reports without a SQL statement, checked against brute-force computations."""

import math
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from spikewatch.plans import archive as A
from spikewatch.plans import live_log as L
from tests import brute
from tests.compare import duck_rows


def _archive_posts(folder):
    return [r["value"] for r in brute.table(folder, "post_archive") if r["value"] is not None]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_normalized_daily_mentions(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for v in _archive_posts(folder):
        item = v["itemInfos"] or {}
        if item.get("id") is None or v["time_stamp"] is None or item.get("text") is None:
            continue
        day = (brute.EPOCH + timedelta(seconds=math.floor(v["time_stamp"]))).date()
        words = set(unicodedata.normalize("NFKC", item["text"]).casefold().split())
        for w in words:
            want[(day, w)] += 1
    got = {(r.date, r.word): r.mentions for r in A.daily_mentions_normalized(spark, folder).collect()}
    assert got == dict(want)


def test_engagement_quantiles_within_rank_tolerance(spark, sf001):
    cols, rows = duck_rows(sf001, A.POST_FLATTEN_SQL)
    groups = defaultdict(list)
    for r in rows:
        rec = dict(zip(cols, r))
        if rec["date"] is not None and rec["engagement_count"] is not None:
            groups[(rec["date"], rec["challenge_name"])].append(rec["engagement_count"])
    got = {(r.date, r.challenge_name): r for r in A.engagement_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _windows(folder):
    return brute.window_counts(brute.token_rows(brute.log_posts(folder)))


def test_batch_end_to_end_scores(spark, sf001):
    cutoff = L.first_log_date(spark, sf001)
    sql = A.ROLLING_BASELINE_SQL.replace("FROM d\n", f"FROM d WHERE date < DATE '{cutoff}'\n")
    cols, rows = duck_rows(sf001, sql)
    latest = {}
    for r in rows:
        rec = dict(zip(cols, r))
        if rec["word"] not in latest or rec["date"] > latest[rec["word"]][0]:
            latest[rec["word"]] = (rec["date"], rec["avg_mentions"], rec["std_mentions"])
    got = {(r.word, r.window_start): r for r in L.spike_batch_end_to_end(spark, sf001).collect()}
    windows = _windows(sf001)
    assert len(got) == len(windows)
    for key, ids in windows.items():
        _, avg, std = latest.get(key[0], (None, 0.0, 0.0))
        r = got[key]
        assert r.avg_mentions == pytest.approx(avg) and r.std_mentions == pytest.approx(std)
        assert r.is_outlier == brute.flag(len(ids), avg, std)


def test_seasonal_scores(spark, sf001):
    cols, rows = duck_rows(sf001, A.SEASONAL_SLOT_BASELINE_SQL)
    base = {(r[cols.index("word")], r[cols.index("slot")]): (r[cols.index("avg_mentions")], r[cols.index("std_mentions")])
            for r in rows}
    got = {(r.word, r.window_start): r for r in L.spike_scores_seasonal(spark, sf001).collect()}
    for (word, start), ids in _windows(sf001).items():
        slot = (start.hour * 60 + start.minute) // 15
        avg, std = base.get((word, slot), (0.0, 0.0))
        r = got[(word, start)]
        assert r.avg_mentions == pytest.approx(avg) and r.std_mentions == pytest.approx(std)
        assert r.is_outlier == brute.flag(len(ids), avg, std)


def test_keyword_alerts_are_subscribed_alerts(spark, sf001):
    subs = {(r["brand"], r["keyword"]) for r in brute.table(sf001, "keywords") if r["active"] is True}
    alerts = {(r.word, r.window_start): r for r in L.spike_alerts(spark, sf001).collect()}
    want = {(b, k, s) for (b, k) in subs for (w, s) in alerts if w == k}
    got = L.keyword_alerts(spark, sf001).collect()
    assert {(r.brand, r.keyword, r.window_start) for r in got} == want
    assert len(got) == len(want)
    for r in got:
        a = alerts[(r.keyword, r.window_start)]
        assert r.mentions >= r.threshold and r.threshold == pytest.approx(a.avg_mentions + 2.5 * a.std_mentions)


def test_normalized_windows_and_scores(spark, sf001):
    want = defaultdict(int)
    for _, post in brute.log_posts(sf001):
        item = post.get("itemInfos") if isinstance(post.get("itemInfos"), dict) else {}
        text, pid, ts = item.get("text"), item.get("id"), post.get("time_stamp")
        if not isinstance(text, str) or pid is None or not isinstance(ts, (int, float)) or isinstance(ts, bool):
            continue
        sec = math.floor(ts)
        start = brute.EPOCH + timedelta(seconds=sec - sec % 900)
        for w in set(unicodedata.normalize("NFKC", text).casefold().split()):
            want[(w, start)] += 1
    got = {(r.word, r.window_start): r.mentions for r in L.window_mentions_normalized(spark, sf001).collect()}
    assert got == dict(want)
    scored = L.spike_scores_normalized(spark, sf001)
    assert scored.count() == len(want)
    assert scored.where("is_outlier = 1 AND (avg_mentions < 1 OR mentions < avg_mentions + 2.5 * std_mentions)").count() == 0
