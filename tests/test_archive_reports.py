"""Archive reports against reference SQL over the same tables."""

import pytest

from spikewatch.plans import archive as A
from tests.compare import assert_same_rows

CASES = [
    ("post_flatten", A.POST_FLATTEN_SQL),
    ("post_tokens", A.POST_TOKENS_SQL),
    ("daily_mentions", A.DAILY_MENTIONS_SQL),
    ("rolling_baseline", A.ROLLING_BASELINE_SQL),
    ("baseline_sqrt_scaling", A.BASELINE_SQRT_SCALING_SQL),
    ("baseline_calendar_frame", A.BASELINE_CALENDAR_FRAME_SQL),
    ("baseline_as_of", A.BASELINE_AS_OF_SQL),
    ("seasonal_slot_baseline", A.SEASONAL_SLOT_BASELINE_SQL),
    ("challenge_engagement_fused", A.CHALLENGE_ENGAGEMENT_FUSED_SQL),
    ("challenge_engagement_exploded", A.CHALLENGE_ENGAGEMENT_EXPLODED_SQL),
    ("author_engagement", A.AUTHOR_ENGAGEMENT_SQL),
    ("music_engagement", A.MUSIC_ENGAGEMENT_SQL),
    ("musician_engagement", A.MUSICIAN_ENGAGEMENT_SQL),
    ("challenge_engagement_ranked", A.CHALLENGE_ENGAGEMENT_RANKED_SQL),
    ("top_authors_daily", A.TOP_AUTHORS_DAILY_SQL),
    ("duplicate_post_report", A.DUPLICATE_POST_REPORT_SQL),
    ("distinct_authors_per_word_approx", A.DISTINCT_AUTHORS_PER_WORD_SQL),
    ("trending_words_approx", A.TRENDING_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(A, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_matches_as_of_join(spark, request, which):
    from spikewatch.plans import live_log as L

    folder = request.getfixturevalue(which)
    assert_same_rows(L.spike_backtest(spark, folder), folder, L.SPIKE_BACKTEST_SQL)
