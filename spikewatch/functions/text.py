"""Caption tokenisers.

The detector's notion of a word is deliberately literal: a caption is split on the single
space character only, so case, punctuation, hashtags, tabs and newlines stay inside words
and consecutive spaces produce the empty word ``''``. A post mentions a word at most once.
A normalising tokeniser is offered for reports that should count ``Sale`` and ``sale``
together.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_tokens(text: Column | str, separator: str = " ") -> Column:
    """Distinct tokens of ``text`` split on ``separator`` (a literal string).

    Leading, trailing and doubled separators give ``''``; an empty caption gives ``['']``
    and a null caption null. Runs in the JVM (no Python).
    """
    text = _col(text)
    parts = F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(
        F.split(text, re.escape(separator), -1)
    )
    return F.array_distinct(parts)


def normalize_caption(text: str) -> list[str]:
    """NFKC, full Unicode case folding, then split on runs of Unicode white space."""
    folded = unicodedata.normalize("NFKC", text).casefold()
    return folded.split()


def normalized_tokens(text: Column | str) -> Column:
    """Distinct case-folded, NFKC-normalised tokens split on any white space.

    Spark has no Unicode normalisation or full case folding built in, so this one step runs in
    Python, few captions at a time; de-duplication happens back in the JVM.
    """
    # Non-deterministic only to keep the optimizer from evaluating it more than once.
    tokens = F.udf(
        lambda t: None if t is None else normalize_caption(t), T.ArrayType(T.StringType()), useArrow=False
    ).asNondeterministic()
    return F.array_distinct(tokens(_col(text)))
