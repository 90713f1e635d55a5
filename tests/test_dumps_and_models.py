"""NDJSON dumps, the archive writer's output and the trend-and-season model."""

import json
import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from spikewatch.operators.forecast import fit_trend_season, forecast_windows
from spikewatch.plans import dumps as DP
from spikewatch.plans import live_log as L
from tests import brute


def _line_post(line):
    text = line.removeprefix("\ufeff").removesuffix("\r")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dump_lines_split_into_posts_and_rejects(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = brute.table(folder, "dump_lines")
    sends = {(r["file_name"], r["line_no"]): r["sent_at"] for r in brute.table(folder, "dump_sends")}
    want = {(r["file_name"], r["line_no"]): _line_post(r["line"]) for r in lines}
    flat = {(r.file_name, r.line_no): r for r in DP.dump_post_flatten(spark, folder).collect()}
    rejects = {(r.file_name, r.line_no) for r in DP.dump_line_rejects(spark, folder).collect()}
    assert set(flat) == {k for k, v in want.items() if v is not None}
    assert rejects == {k for k, v in want.items() if v is None}
    for key, row in flat.items():
        post = want[key]
        item = post.get("itemInfos") or {}
        assert row.post_id == item.get("id")
        assert row.text == item.get("text")
        sent = sends.get(key)
        assert row.time_stamp == (None if sent is None else pytest.approx(sent.replace(tzinfo=timezone.utc).timestamp(), abs=1e-6))


def test_post_log_parse_keeps_ids(spark, sf001):
    parsed = L.post_log_parse(spark, sf001)
    assert parsed.columns == ["kafka_partition", "kafka_offset", "value"]
    assert parsed.count() == len(brute.log_posts(sf001))


def test_trend_fit_matches_least_squares(spark):
    # Made-up token rows: word 'a' with 1, 3 and 5 posts on three days, word 'b' on day 2 only.
    day0 = date(2026, 1, 1)
    rows = []
    for d, n in enumerate([1, 3, 5]):
        for i in range(n):
            rows.append((f"a{d}{i}", datetime(2026, 1, 1 + d, 10, 0), date(2026, 1, 1 + d), "a"))
    rows.append(("b0", datetime(2026, 1, 2, 23, 50), date(2026, 1, 2), "b"))
    tokens = spark.createDataFrame(rows, "post_id string, event_time timestamp, date date, word string")
    trend, season = fit_trend_season(tokens, day0, 3)
    t = {r.word: r for r in trend.collect()}
    assert t["a"].slope == pytest.approx(2.0) and t["a"].intercept == pytest.approx(1.0)
    assert t["a"].resid_std == pytest.approx(0.0, abs=1e-9)
    # 'b': y = (0, 1, 0) -> slope 0, intercept 1/3, residual sum of squares 2/3 over 1 degree of freedom.
    assert t["b"].slope == pytest.approx(0.0) and t["b"].intercept == pytest.approx(1 / 3)
    assert t["b"].resid_std == pytest.approx(math.sqrt(2 / 3))
    shares = {(r.word, r.slot): r.share for r in season.collect()}
    assert shares[("a", 40)] == pytest.approx((9 + 0.5) / (9 + 48))
    counts = spark.createDataFrame(
        [("a", datetime(2026, 1, 4, 10, 0), datetime(2026, 1, 4, 10, 15), 30),
         ("a", datetime(2026, 1, 4, 11, 0), datetime(2026, 1, 4, 11, 15), 1),
         ("zzz", datetime(2026, 1, 4, 10, 0), datetime(2026, 1, 4, 10, 15), 99)],
        "word string, window_start timestamp, window_end timestamp, mentions long",
    )
    out = {(r.word, r.window_start.hour): r for r in forecast_windows(counts, trend, season, day0).collect()}
    expected = 7.0 * (9.5 / 57)
    assert out[("a", 10)].expected_mentions == pytest.approx(expected)
    assert out[("a", 10)].is_outlier == 1
    assert out[("a", 11)].is_outlier == 0
    assert out[("zzz", 10)].expected_mentions == 0 and out[("zzz", 10)].is_outlier == 0


def test_trend_model_scores_every_log_window(spark, sf001):
    scored = L.seasonal_trend_spike_model(spark, sf001)
    assert scored.count() == L.window_mentions(spark, sf001).count()
    assert scored.where(F.col("expected_mentions") < 0).count() == 0
