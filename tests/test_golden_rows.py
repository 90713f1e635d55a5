"""Small hand-built posts with worked results: tokens, windows, engagement, baselines
and the outlier rule. All rows are made up for the test."""

from datetime import date, datetime, timedelta, timezone

import pytest

from spikewatch.functions.schema import POST_SCHEMA
from spikewatch.operators import baselines as B
from spikewatch.operators import engagement as E
from spikewatch.operators import mentions as M
from spikewatch.operators import posts as P
from spikewatch.operators import spikes as S


def _ts(h, m, s=0):
    return datetime(2024, 1, 8, h, m, s, tzinfo=timezone.utc).timestamp() + 0.25


def _post(pid, when, text, counts, challenges):
    comments, likes, shares = counts
    return {
        "authorInfos": {"userId": "u-" + pid, "uniqueId": pid},
        "challengeInfoList": None if challenges is None else [
            {"challengeId": "c_" + n, "challengeName": n, "isCommerce": c} for n, c in challenges
        ],
        "itemInfos": {"id": pid, "text": text, "commentCount": comments, "diggCount": likes, "shareCount": shares},
        "musicInfos": None,
        "time_stamp": when,
    }


POSTS = [
    _post("p1", _ts(10, 0), "sale sale now", (1, 10, 2), [("fyp", False)]),
    _post("p2", _ts(10, 7), "Sale  now", (0, 5, 0), [("fyp", False), ("deal", True)]),
    _post("p3", _ts(10, 14, 59), "sale now!", (2, None, 1), [("fyp", False)]),
    _post("p4", _ts(10, 15), "sale", (3, 3, 3), []),
    _post("p5", _ts(23, 50), None, (1, 1, 1), [("deal", True)]),
    _post("p6", _ts(23, 50), "now", (0, 0, 4), [("deal", True)]),
]


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(p,) for p in POSTS] + [(None,)]
    return spark.createDataFrame(rows, f"value {POST_SCHEMA.simpleString()}")


def test_daily_counts(posts):
    got = {(r.word, r.mentions) for r in M.daily_mentions(P.post_tokens(posts)).collect()}
    assert got == {("sale", 3), ("now", 3), ("Sale", 1), ("now!", 1), ("", 1)}


def test_window_counts(posts):
    rows = M.window_mentions(P.post_tokens(posts)).collect()
    got = {(r.word, r.window_start.strftime("%H:%M")): r.mentions for r in rows}
    assert got == {
        ("sale", "10:00"): 2, ("now", "10:00"): 2, ("Sale", "10:00"): 1, ("now!", "10:00"): 1, ("", "10:00"): 1,
        ("sale", "10:15"): 1, ("now", "23:45"): 1,
    }
    late = [r for r in rows if r.window_start.hour == 23][0]
    assert (late.end_year, late.end_month, late.end_day) == (2024, 1, 9)


def test_window_ids(posts):
    rows = M.window_mentions(P.post_tokens(posts), with_ids=True).collect()
    got = {(r.word, r.window_start.strftime("%H:%M")): r.ids for r in rows}
    assert got[("sale", "10:00")] == ["p1", "p3"]
    assert got[("now", "10:00")] == ["p1", "p2"]


def test_fused_and_exploded_engagement(posts):
    flat = P.flatten_posts(posts)
    fused = {r.challenge_name: r.total_engagement for r in E.daily_engagement(flat, "challenge_name").collect()}
    assert fused == {"fyp": 13, "": 9, "deal": 7, "fypdeal": 5}
    exploded = {r.challenge_name: r.total_engagement for r in E.challenge_engagement_exploded(posts).collect()}
    assert exploded == {"fyp": 18, "deal": 12}
    flags = {r.post_id: r.is_commerce for r in flat.collect()}
    assert flags == {"p1": False, "p2": None, "p3": False, "p4": None, "p5": True, "p6": True}


def test_rolling_baseline_example(spark):
    counts = [96, 192, 288, 96, 192, 288, 192, 960]
    # Gaps between the dates must not change anything: the frame counts rows.
    days = [date(2024, 1, 1) + timedelta(days=3 * i) for i in range(8)]
    df = spark.createDataFrame(list(zip(days, ["w"] * 8, counts)), "date date, word string, mentions long")
    got = [(r.avg_mentions, r.std_mentions) for r in B.rolling_baselines(df).orderBy("date").collect()]
    avg = [1.0, 1.5, 2.0, 1.75, 1.8, 2.0, 2.0, 3.285714]
    std = [0.0, 0.707107, 1.0, 0.957427, 0.836660, 0.894427, 0.816497, 3.039424]
    assert [round(a, 6) for a, _ in got] == avg
    assert [round(s, 6) for _, s in got] == std


@pytest.mark.parametrize(
    "mentions,avg,std,flag",
    [(7, 2.0, 2.0, 1), (6, 2.0, 2.0, 0), (1, 1.0, 0.0, 1), (500, 0.99, 0.0, 0), (500, None, None, 0)],
)
def test_outlier_rule(spark, mentions, avg, std, flag):
    counts = spark.createDataFrame([("w", mentions)], "word string, mentions long")
    base = spark.createDataFrame([] if avg is None else [("w", avg, std)],
                                 "word string, avg_mentions double, std_mentions double")
    row = S.score_windows(counts, base).first()
    assert row.is_outlier == flag
    if avg is None:
        assert (row.avg_mentions, row.std_mentions) == (0.0, 0.0)


def test_pick_latest_and_earliest(spark):
    rows = [
        (date(2024, 1, 1), "w", 1.0, None, datetime(2024, 1, 2)),
        (date(2024, 1, 3), "w", 2.0, 0.5, datetime(2024, 1, 4)),
        (date(2024, 1, 3), "w", 9.0, 0.5, datetime(2024, 1, 5)),
        (date(2024, 1, 3), "w", 9.0, 0.5, datetime(2024, 1, 5)),
        (None, "w", 99.0, 0.0, datetime(2024, 1, 9)),
        (date(2024, 1, 2), "W", 3.0, 1.0, datetime(2024, 1, 3)),
    ]
    stored = spark.createDataFrame(rows, "date date, word string, avg_mentions double, std_mentions double, computed_at timestamp")
    latest = {r.word: (r.date, r.avg_mentions, r.std_mentions) for r in B.pick_stored_baseline(stored).collect()}
    assert latest == {"w": (date(2024, 1, 3), 9.0, 0.5), "W": (date(2024, 1, 2), 3.0, 1.0)}
    early = {r.word: (r.date, r.avg_mentions, r.std_mentions) for r in B.pick_stored_baseline(stored, "earliest").collect()}
    assert early["w"] == (date(2024, 1, 1), 1.0, 0.0)
    cut = {r.word: r.date for r in B.pick_stored_baseline(stored, cutoff="2024-01-02").collect()}
    assert cut == {"w": date(2024, 1, 1), "W": date(2024, 1, 2)}


def test_interval_join_keeps_unmatched_windows_once(spark):
    t0 = datetime(2024, 1, 8, 10, 0)
    counts = spark.createDataFrame(
        [("a", t0, t0 + timedelta(minutes=15), 3), ("b", t0, t0 + timedelta(minutes=15), 1)],
        "word string, window_start timestamp, window_end timestamp, mentions long",
    )
    stats = spark.createDataFrame(
        [("a", t0 - timedelta(minutes=15), 1.0, 0.1),  # exactly 30 minutes before the end: matches
         ("a", t0 + timedelta(minutes=15), 2.0, 0.2),  # at the end: matches
         ("a", t0 - timedelta(minutes=16), 3.0, 0.3),  # too early
         ("a", t0 + timedelta(minutes=16), 4.0, 0.4)],  # after the end
        "word string, latest_endtime timestamp, avg_mentions double, std_mentions double",
    )
    from spikewatch.operators.messages import interval_join_stats

    rows = interval_join_stats(counts, stats).collect()
    assert sorted(r.avg_mentions for r in rows if r.word == "a") == [1.0, 2.0]
    assert [(r.word, r.latest_endtime) for r in rows if r.word == "b"] == [("b", None)]


def test_normalized_tokens(spark):
    # Made-up captions: mixed case, decomposed accent, no-break space and tabs.
    df = spark.createDataFrame([("Sale\u00a0sale\tCAFE\u0301 caf\u00e9  ",)], "t string")
    from spikewatch.functions.text import normalized_tokens

    assert sorted(df.select(normalized_tokens("t").alias("w")).first().w) == ["caf\u00e9", "sale"]


def test_decoders_null_mistyped_fields(spark):
    from spikewatch.operators.messages import decode_counts, decode_stats

    # Made-up topic messages: good, mistyped, truncated and keyless.
    rows = [
        (0, 1, "word_counts", "sale",
         '{"window": {"start": "2024-01-08T10:00:00.000Z", "end": "2024-01-08T10:15:00.000Z"}, "ids": ["a"], "TotalMentions": 1}'),
        (0, 2, "word_counts", "sale", '{"window": {"start": 123, "end": "x"}, "ids": "a", "TotalMentions": "2"}'),
        (0, 3, "word_counts", "sale", '{"window": {"start": "2024-01-08T10:00'),
        (0, 4, "word_counts", None, '{"ids": []}'),
        (0, 5, "word_stats", "sale", '{"latest_endtime": "2024-01-08T10:15:00Z", "avg_mentions": "1.5", "std_mentions": 0.5}'),
    ]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, topic string, key string, value string")
    log = log.selectExpr("kafka_partition", "kafka_offset", "current_timestamp() AS kafka_ts", "topic",
                         "CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
    counts = {r.kafka_offset: r for r in decode_counts(log).collect()}
    assert set(counts) == {1, 2}
    assert counts[1].window_start == datetime(2024, 1, 8, 10, 0) and counts[1].mentions == 1
    assert (counts[1].end_year, counts[1].end_month) == (2024, 1)
    bad = counts[2]
    assert bad.window_start is None and bad.window_end is None and bad.ids is None and bad.mentions is None
    stats = decode_stats(log).collect()
    assert len(stats) == 1 and stats[0].avg_mentions is None and stats[0].std_mentions == 0.5


def test_captions_reach_the_normaliser_few_at_a_time(spark):
    from spikewatch.functions.text import normalized_tokens

    words = spark.createDataFrame([("Sale",)], "t string").select(normalized_tokens("t"))
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
