"""Find stretches of a text that repeat themselves: "buy now buy now buy now".

A run is a stretch of words with a smallest period ``q`` that holds for at least twice ``q`` words
and that no neighbouring word extends. Its first word and the word ``q`` later begin suffixes that
agree for at least ``q`` words. So the suffixes of a text are sorted, and those that agree for
longest are united first. Each class of united suffixes keeps its positions in order. Two positions
that become neighbours in a class, no further apart than their suffixes agree, lie in a run of that
period. Suffixes that agree for less than half the least length cannot start a run and are left out
early, which leaves most texts nothing to sort.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.texts import id_and_text, map_texts

#: Odd multiplier that spreads word numbers over 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def numbered_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each distinct word, with a 0 after every text, and the place of each text's start."""
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    codes = np.zeros(starts[-1], np.int64)
    flat = pa.array([w for words in texts for w in words], pa.binary())
    inside = np.ones(len(codes), bool)
    inside[starts[1:] - 1] = False
    codes[inside] = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    return codes, starts


def texts_with_repeats(codes: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """Numbers of the texts in which some ``words`` consecutive words may occur twice."""
    size = len(codes) - words + 1
    if size < 2:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:size]
    key = text.astype(np.uint64)
    for i in range(words):
        key = (key ^ codes[i : i + size].astype(np.uint64)) * SPREAD
        key ^= key >> np.uint64(29)
    order = np.argsort(key)
    key = key[order]
    return np.unique(text[order[1:][key[1:] == key[:-1]]])


def sorted_suffixes(codes: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of suffixes in order, and for how many words each agrees with the next one.

    Only suffixes of one text are compared. Those that share no ``least`` words with another may be missing.
    """
    size = len(codes)
    key = text * (codes.max() + 1) + codes
    order = np.argsort(key, kind="stable")
    key, ranks, width, levels = key[order], np.zeros(size, np.int64), 1, []
    while len(order):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        # Suffixes with the same beginning are ranked by the place of the first of them.
        own = ranks[order]
        place = own + np.arange(len(order)) - np.searchsorted(own, own)
        ranks[order] = place[first][group]
        levels.append(ranks.astype(np.int32))
        order = order[np.diff(first, append=len(order))[group] > 1]
        if width <= least:
            kept = order
        following = ranks[np.minimum(order + width, size - 1)]
        by_next = np.lexsort((following, ranks[order]))
        order = order[by_next]
        key = ranks[order] * size + following[by_next]
        width *= 2
    kept = kept[np.argsort(ranks[kept], kind="stable")]
    one, other, agree = kept[:-1], kept[1:], np.zeros(max(len(kept) - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(one + agree, size - 1), np.minimum(other + agree, size - 1)
        agree += (levels[level][a] == levels[level][b]) * (1 << level)
    return kept, agree


def seeded_runs(suffixes: list[int], agree: list[int], by_agreement: list[int]) -> dict[tuple[int, int], int]:
    """First word of every run, by its period and end."""
    # A class is a range of the sorted suffixes, so its two ends are enough to find it.
    places = [[s] for s in suffixes]
    left, right = list(range(len(suffixes))), list(range(len(suffixes)))
    runs: dict[tuple[int, int], int] = {}
    for edge in by_agreement:
        words, first, last = agree[edge], left[edge], right[edge + 1]
        more, few = places[first], places[edge + 1]
        if len(more) < len(few):
            more, few = few, more
        for place in few:
            more.insert(bisect_left(more, place), place)
        for i, place in enumerate(few):
            at = bisect_left(more, place)
            if at and (a := more[at - 1]) >= place - words and not (i and a == few[i - 1]):
                key = (place - a, place + words)
                runs[key] = min(a, runs.get(key, a))
            if at + 1 < len(more) and (b := more[at + 1]) <= place + words and not (i + 1 < len(few) and b == few[i + 1]):
                key = (b - place, b + words)
                runs[key] = min(place, runs.get(key, place))
        places[first], places[edge + 1] = more, None
        left[last], right[first] = first, last
    return runs


def find_runs(texts: list[list[bytes]], min_words: int) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each text, in this order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    least = max(min_words // 2, 1)
    likely = texts_with_repeats(*numbered_words(texts), least).tolist()
    if not likely:
        return found
    codes, starts = numbered_words([texts[i] for i in likely])
    text = np.repeat(np.arange(len(likely)), np.diff(starts))
    suffixes, agree = sorted_suffixes(codes, text, least)
    enough = np.flatnonzero(agree >= least)
    by_agreement = enough[np.argsort(-agree[enough], kind="stable")]
    for (period, end), start in seeded_runs(suffixes.tolist(), agree.tolist(), by_agreement.tolist()).items():
        if end - start >= min_words:
            own = text[start]
            found[likely[own]].append((int(start - starts[own]), end - start, period))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words less all but the first period of each run, joined by single spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """The runs of at least ``min_words`` words in every document, and its text without the repeats.

    Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    period) and ``collapsed``: the words that are not in a run after its first period, joined by
    single spaces. Words are separated by ASCII white space and compared exactly. Null, empty and
    blank texts have no runs and collapse to an empty text. Every row gets a row, also where a
    ``doc_id`` repeats or is null.
    """

    def work(doc_ids: list, texts: list) -> dict[str, list]:
        words = [t.encode().split() for t in texts]
        runs = find_runs(words, min_words)
        return {
            "doc_id": doc_ids,
            "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs],
            "collapsed": [without_repeats(w, own) for w, own in zip(words, runs, strict=True)],
        }

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return map_texts(id_and_text(docs), work, f"doc_id bigint, runs array<{run}>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One flat row per document: its number of runs, the longest one, and digests of runs and text.

    The longest run is the one of greatest length; ties go to the smallest start, then period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        F.col("_longest.length").alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
