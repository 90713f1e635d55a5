"""Repeated strings, periodic runs and vector clusters, against brute force."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from spikewatch.llm import periodic_runs, repeated_bytes, vector_clusters

ODD_TEXTS = [(0, None), (1, ""), (2, "short"), (None, "ab" * 150), (3, "ab" * 150), (3, "x" * 250)]


def without_repeated(texts, length):
    seen = Counter(b[i : i + length] for b in texts for i in range(len(b) - length + 1))
    for b in texts:
        gone = {p for i in range(len(b) - length + 1) if seen[b[i : i + length]] > 1 for p in range(i, i + length)}
        yield len(b), bytes(c for p, c in enumerate(b) if p not in gone), sum(p - 1 not in gone for p in gone)


@pytest.mark.parametrize("group_rows", [repeated_bytes.GROUP_ROWS, 1])
def test_repeated_strings_go(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_bytes, "GROUP_ROWS", group_rows)
    rng = random.Random(5)
    parts = ["".join(rng.choices("abcdé \n", k=rng.randrange(20, 90))) for _ in range(12)]
    rows = ODD_TEXTS + [(i, "".join(rng.choices(parts, k=6))) for i in range(10, 60)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id bigint, text string, body string")
    found = repeated_bytes.remove_repeated_strings(docs, length=60).collect()
    got = sorted((str(r.doc_id), r.n_bytes, bytes(r.kept), len(r.removed)) for r in found)
    want = without_repeated([(t or "").encode() for _, t in rows], 60)
    assert got == sorted((str(i), *w) for (i, _), w in zip(rows, want, strict=True))
    assert repeated_bytes.remove_repeated_strings(docs.where("false")).count() == 0


def runs_of(words, least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            if len(run) >= max(least, 2 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(6)
    rows = [*ODD_TEXTS[:3], (None, "a " * 40), (4, "b b"), (4, "b " * 12)]
    for i in range(5, 300):
        words = rng.choices("abc"[: rng.randrange(1, 4)], k=rng.randrange(50))
        if words and i % 2:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words = [words[min(start + (k - start) % period, len(words) - 1)] if k >= start else w for k, w in enumerate(words)]
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id bigint, text string, runs string")
    found = periodic_runs.periodic_runs(docs).collect()
    want = []
    for i, text in rows:
        words = (text or "").split()
        runs = runs_of(words, 12)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((str(i), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(want)
    assert periodic_runs.summarize_runs(periodic_runs.periodic_runs(docs.where("false"))).count() == 0


def test_clusters_equal_measuring_everything(spark):
    rng = np.random.default_rng(7)
    points = (rng.normal(size=(9, 4))[rng.integers(9, size=400)] + rng.normal(scale=0.3, size=(400, 4))).tolist()
    odd = [(500, None), (501, [1.0]), (502, [1.0, None, 2.0, 3.0]), (503, [1.0, math.inf, 2.0, 3.0]), (504, [math.nan] * 4)]
    rows = [*enumerate(points), (7, points[7]), *odd]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, cluster int")
    members, centroids = vector_clusters.cluster_vectors(vectors, clusters=12, rounds=6, dimensions=4, scale=16)
    whole = [(i, [math.floor(16 * x) for x in p]) for i, p in rows[:401]]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    own, centres = np.array([p for _, p in whole]), np.array([p for _, p in order[:12]])
    for step in range(7):
        apart = ((own[:, None] - centres) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if step < 6:
            centres = np.array([own[nearest == c].sum(axis=0) // max((nearest == c).sum(), 1) if (nearest == c).any() else centres[c] for c in range(12)])
    assert (centroids == centres).all()
    assert sorted(map(tuple, members.collect())) == sorted(zip([i for i, _ in whole], nearest.tolist(), apart.min(axis=1).tolist(), strict=True))
    assert vector_clusters.cluster_vectors(vectors.where("false"))[0].count() == 0


def test_bounds_save_most_measurements():
    rng = np.random.default_rng(8)
    points = (np.repeat(rng.integers(-900, 900, (20, 8)), 50, axis=0) + rng.integers(-9, 9, (1000, 8))).astype(np.int64)
    history = points[::50][None].copy()
    bounds, measured = np.zeros((1000, 20)), np.zeros((1000, 20), np.int64)
    cluster, _ = vector_clusters.nearest(points, np.zeros(1000, np.int64), bounds, measured, history)
    history = np.concatenate([history, history + 1])
    vector_clusters.nearest(points, cluster, bounds, measured, history)
    assert (measured == 1).mean() < 0.1
