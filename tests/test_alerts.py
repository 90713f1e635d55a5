"""Incidents, alert delays and companion words, against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from spikewatch.operators.components import connected_components
from spikewatch.operators.incidents import group_incidents
from spikewatch.plans import alerts as R
from spikewatch.plans import live_log as L
from tests import brute

START = datetime(2026, 1, 1)
STEP = timedelta(minutes=15)


def incidents(posts):
    """Incident start, word and size of every alert, from {(window_start, word): posts}."""
    alerts, group = sorted(posts), {a: a for a in posts}
    for a in alerts:
        for b in alerts:
            near = a[1] == b[1] and b[0] - a[0] == STEP
            shared = a[0] == b[0] and 2 * len(posts[a] & posts[b]) >= min(len(posts[a]), len(posts[b]))
            if (near or shared) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    sizes = Counter(group.values())
    return sorted((*a, *group[a], sizes[group[a]]) for a in alerts)


def grouped(spark, posts):
    alerts = spark.createDataFrame([(w, t, t + STEP) for t, w in posts], "word string, window_start timestamp, window_end timestamp")
    members = spark.createDataFrame([(t, w, p) for (t, w), own in posts.items() for p in own], "window_start timestamp, word string, post_id string")
    return sorted((r.window_start, r.word, r.incident_start, r.incident_word, r.incident_alerts) for r in group_incidents(alerts, members).collect())


def test_incidents_equal_brute_force(spark):
    rng = random.Random(8)
    for trial in range(4):
        posts = {}
        for window in range(3):
            for word in rng.sample("abcdefghijklmnop", 9):
                pool = [f"p{i}" for i in range(rng.choice([4, 9, 30]))]
                posts[START + window * STEP * rng.choice([1, 2]), word] = set(rng.sample(pool, rng.randrange(1, len(pool) + 1)))
        assert grouped(spark, posts) == incidents(posts), trial


def test_one_post_in_very_many_alerts(spark):
    # Made-up: every alert has the long post; most have two of their own, so the long one is no link.
    posts = {(START, f"w{i:03}"): {"long", f"a{i}", f"b{i}"} for i in range(150)}
    posts |= {(START, f"x{i:03}"): {"long", f"c{i}", f"d{i // 2}"} for i in range(20)}
    assert grouped(spark, posts) == incidents(posts)
    posts[START, "only"] = {"long"}
    assert {r[2:] for r in grouped(spark, posts)} == {(START, "only", 171)}


def test_components_of_a_path_a_star_and_nothing(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    edges = spark.createDataFrame(path + star, "a int, b int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(edges.where("false")).count() == 0


def test_components_of_a_small_graph_stay_in_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
        assert found.rdd.getNumPartitions() < 10
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def log_words(folder):
    """Arrival time, window start and words of each counted message of the log."""
    out = []
    for message, post in brute.log_posts(folder):
        item = post.get("itemInfos") or {}
        seconds = post.get("time_stamp")
        if item.get("id") is None or not isinstance(item.get("text"), str) or seconds is None:
            continue
        start = datetime(1970, 1, 1) + timedelta(seconds=seconds // 900 * 900)
        out.append((message["kafka_ts"].replace(tzinfo=None), start, set(item["text"].split(" "))))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alerts_are_timed_and_explained(spark, request, which):
    folder = request.getfixturevalue(which)
    messages = log_words(folder)
    want = set()
    for a in L.spike_alerts(spark, folder).collect():
        times = sorted(t for t, start, words in messages if start == a.window_start and a.word in words)
        assert len(times) == a.mentions
        at = next(t for i, t in enumerate(times) if sum(x <= t for x in times) >= a.threshold)
        want.add((a.word, a.window_start, a.mentions, at, (at - a.window_start) // timedelta(seconds=1), at < a.window_end))
    assert {tuple(r) for r in R.alert_delay(spark, folder).collect()} == want and want

    usual = Counter(w for _, _, words in messages for w in words)
    want = set()
    for a in L.keyword_alerts(spark, folder).collect():
        behind = [words for _, start, words in messages if start == a.window_start and a.keyword in words]
        together = Counter(w for words in behind for w in words if w not in ("", a.keyword))
        excess = {w: n * len(messages) - a.mentions * usual[w] for w, n in together.items()}
        for word, own in excess.items():
            rank = 1 + sum(x > own for x in excess.values())
            if own > 0 and rank <= 10:
                want.add((a.brand, a.keyword, a.window_start, word, together[word], own / len(messages), rank))
    assert {tuple(r) for r in R.alert_companion_words(spark, folder).collect()} == want and want


def test_incidents_of_the_log(spark, sf001):
    posts = defaultdict(set)
    ids = {(r.word, r.window_start): r.ids for r in L.window_mentions_with_ids(spark, sf001).collect()}
    for a in L.spike_alerts(spark, sf001).collect():
        posts[a.window_start, a.word] = set(ids[a.word, a.window_start])
    found = R.spike_incidents(spark, sf001).collect()
    assert sorted((r.window_start, r.word, r.incident_start, r.incident_word, r.incident_alerts) for r in found) == incidents(posts)
