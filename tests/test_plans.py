"""Physical plan shapes that keep the reports cheap at scale."""

import re

from spikewatch.plans import archive as A
from spikewatch.plans import live_log as L
from spikewatch.plans import stored as S


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df):
    text = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return re.findall(r"ReadSchema: (.*)", df._jdf.queryExecution().explainString(text))


def test_archive_tokens_read_three_leaves(spark, sf0001):
    schemas = _read_schemas(A.daily_mentions(spark, sf0001))
    assert schemas == ["struct<value:struct<itemInfos:struct<id:string,text:string>,time_stamp:double>>"]


def test_flat_posts_need_no_python(spark, sf0001):
    plan = _plan(A.post_flatten(spark, sf0001))
    assert "EvalPython" not in plan


def test_log_bodies_are_read_by_python_once(spark, sf0001):
    plan = _plan(L.spike_scores(spark, sf0001))
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan


def test_picks_limit_each_group_before_the_shuffle(spark, sf0001):
    for df in (S.baseline_latest(spark, sf0001), A.top_authors_daily(spark, sf0001), A.trending_words_approx(spark, sf0001)):
        assert "WindowGroupLimit" in _plan(df)


def test_counts_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(A.daily_mentions(spark, sf0001))
    assert plan.count("HashAggregate") >= 2


def test_slice_shuffles_its_tokens_once(spark, sf0001):
    from spikewatch.sources.tables import read_table

    plan = _plan(A.spike_slice(read_table(spark, sf0001, "post_archive")))
    # Both uses of the window counts start from the same exchange.
    assert set(re.findall(r"Exchange (\w+\(\w+)", plan)) == {"hashpartitioning(word"}
    assert "window#" not in "".join(re.findall(r"Exchange (.*)", plan))
