"""Trending names, new words and brand reach, against reference SQL and a plain Python count."""

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from spikewatch.functions.text import normalize_caption
from spikewatch.operators import trends as T
from spikewatch.plans import audience as U
from tests import brute
from tests.compare import assert_same_rows

CASES = [("weekly_trend_leaders", U.WEEKLY_TREND_LEADERS_SQL), ("brand_daily_reach", U.BRAND_DAILY_REACH_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(U, name)(spark, folder), folder, sql)


def test_names_count_on_days_without_a_post(spark):
    day = date(2026, 3, 1)
    totals = spark.createDataFrame(
        [(day, "k", "a", 5), (day + timedelta(9), "k", "a", 8), (day + timedelta(9), "k", "b", 3), (day + timedelta(9), "k", "c", 3)],
        "date date, kind string, name string, total bigint",
    )
    dates = spark.createDataFrame([(day + timedelta(i),) for i in (8, 12, 15, 16, 30)], "date date")
    found = sorted((r.date.day, r["name"], r.this_week, r.last_week, r["rank"]) for r in T.top_gains(totals, dates, "kind", "name", k=2).collect())
    # No one posted on these days. First all gain 3; later a has no earlier week to match, and b and c tie.
    assert found == [(13, "a", 8, 5, 1), (13, "b", 3, 0, 1), (13, "c", 3, 0, 1),
                     (16, "a", 8, 0, 1), (16, "b", 3, 0, 2), (16, "c", 3, 0, 2)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_emerging_words_equal_a_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    posts, authors, first = defaultdict(set), defaultdict(set), {}
    for row in brute.table(folder, "post_archive"):
        post = row["value"]
        item = (post or {}).get("itemInfos") or {}
        if item.get("id") is None or item.get("text") is None or post["time_stamp"] is None:
            continue
        day = datetime.fromtimestamp(int(post["time_stamp"] // 1), timezone.utc).date()
        for word in set(normalize_caption(item["text"])):
            posts[day, word].add(item["id"])
            authors[day, word].add((post["authorInfos"] or {}).get("userId"))
            first[word] = min(day, first.get(word, day))
    start = min(first.values()) + timedelta(7)
    fresh = {k: len(v) for k, v in posts.items() if k[0] >= start and (k[0] - first[k[1]]).days < 7}
    by_day = defaultdict(list)
    for (day, _), n in fresh.items():
        by_day[day].append(n)
    want = set()
    for (day, word), n in fresh.items():
        rank = 1 + sum(m > n for m in by_day[day])
        if rank <= 10:
            want.add((day, word, first[word], n, len(authors[day, word] - {None}), rank))
    got = U.emerging_words(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_a_repeated_keyword_changes_nothing(spark, sf0001, tmp_path):
    def copy(table, rows):
        rows.write.parquet(f"{tmp_path}/{table}.parquet")

    keywords = spark.read.parquet(f"{sf0001}/keywords.parquet")
    copy("keywords", keywords.union(keywords))
    copy("post_archive", spark.read.parquet(f"{sf0001}/post_archive.parquet"))
    assert sorted(U.brand_daily_reach(spark, str(tmp_path)).collect()) == sorted(U.brand_daily_reach(spark, sf0001).collect())
