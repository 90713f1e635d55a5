"""Rule-based quality filter: one table of thresholds, compiled into one projection.

The rules and their measures are DataFrame expressions that Spark evaluates inside its own engine.
Only the count of words in repeated windows, a base check next to the rules, is a vectorised
function: as an expression it takes several times the time of everything else together.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spikewatch.llm.texts import text_of

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
_LOWER_STOP_WORDS = (
    "the of and to in a is that for it was on as with be by at this from or an are "
    "der die das und in zu den von mit ist des im für auf ein eine dem nicht auch es "
    "le la les de des du et un une en que est pour dans qui au sur pas par il "
    "el la los las de y en un una que es por con para del se no su lo al"
).split()
STOP_WORDS = sorted({*_LOWER_STOP_WORDS, *map(str.capitalize, _LOWER_STOP_WORDS)})


class Rule(NamedTuple):
    """Keep a text only if ``least <= value of measure <= most``."""

    measure: str
    least: float
    most: float


#: Verdict of the method, on top of the base checks below.
RULES = (
    Rule("mean_word_length", 2, 20),
    Rule("symbols_per_word", 0, 0.3),
    Rule("stop_word_share", 0.02, 1),
    Rule("duplicate_line_share", 0, 0.5),
)
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50


@F.pandas_udf(LongType())
def repeated_window_words(texts: pd.Series) -> pd.Series:
    """Words that lie in a 3-word window which the text has twice or more."""

    def count(text: str) -> int:
        words = text.encode().split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        if len(seen) == len(windows):
            return 0
        covered, end = 0, 0
        for start, window in enumerate(windows):
            if seen[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered

    return pd.Series([count(t) for t in texts], dtype="int64")


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every text and tell whether it passes the rules.

    Words are runs of characters other than white space. Returns ``doc_id``, the counts
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, ``base_failed`` (under 50
    words, or over half of them in repeated 3-word windows), ``kept`` and the first broken rule
    as ``reason``. A null text counts as empty and fails; each row gets a row, also where ids
    repeat or are null; other columns are not read.
    """
    text, words, lines = F.col("_text"), F.col("_words"), F.col("_lines")
    measured = (
        docs.select("doc_id", text_of(docs).alias("_text"))
        .withColumn("_words", F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda s: s.rlike(f"[^{SPACES}]")))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(text).alias("n_repeat_words"),
            F.size(lines).alias("_n_lines"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("_stop_words"),
        )
    )
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    measures = {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("_stop_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "_n_lines"),
    }
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    broken = F.coalesce(
        F.when(base_failed, F.lit("base")),
        *(F.when(~measures[r.measure].between(r.least, r.most), F.lit(r.measure)) for r in rules),
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), broken.isNull().alias("kept"), broken.alias("reason"),
    )
