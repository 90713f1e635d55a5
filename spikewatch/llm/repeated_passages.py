"""Find passages that repeat within or across documents and keep the earliest.

A text is cut wherever the hash of three words is the least within a window of words: equal
passages are cut alike, whatever surrounds them and however their lines are wrapped. Units that hold
a line break are also hashed in parts, cut at the breaks, so that whole lines are found among other
lines. The digests of the units are grouped over the whole corpus; the occurrence with the lowest
``doc_id`` and position stays. Repeated units that touch or overlap form a passage, reported with its
place in the original text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spikewatch.llm.storage import stored
from spikewatch.llm.texts import id_and_text, map_texts, text_of

#: Words within which at least one cut falls; a repeat of over three times as many is always found.
WINDOW = 12
#: Bytes of UTF-8 text that words are made of: digits, letters and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Odd multipliers of the rolling hashes of letters and of words.
LETTER_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
NAMES = ("doc_id", "digest", "first_word", "last_word", "start", "end")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit integer over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each range of ``values``, the same wherever the range lies."""
    powers = np.full(len(values), base, np.uint64).cumprod()
    inverse = np.full(len(values), pow(base, -1, 1 << 64), np.uint64).cumprod()
    sums = np.concatenate([[np.uint64(0)], (values * powers).cumsum(dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def cut_units(text: str) -> tuple[np.ndarray, ...]:
    """Units of a text: digests, first words and those after the last, first characters and those after the last."""
    # The dotted capital I is the only letter whose small form has more characters.
    octets = np.frombuffer(text.replace("\u0130", "i").lower().encode(), np.uint8)
    inside = np.concatenate([[False], WORD_BYTES[octets], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return (np.zeros(0, np.int64),) * 5
    words = range_hashes(octets.astype(np.uint64) + np.uint64(1), first, last, LETTER_BASE)
    cuts = [[0, len(words)]]
    if len(words) > WINDOW + 2:
        triples = mixed(words[:-2] + np.uint64(3) * words[1:-1] + np.uint64(5) * words[2:])
        windows = np.lib.stride_tricks.sliding_window_view(triples, WINDOW)
        cuts.append(windows.argmin(axis=1) + np.arange(len(windows)))
    cuts = np.unique(np.concatenate(cuts))
    with_lines = np.union1d(cuts, np.searchsorted(first, np.flatnonzero(octets == 10)))
    # A unit without a line break inside is the same in both sets and counts once.
    parted = np.diff(np.searchsorted(with_lines, cuts)) > 1
    starts = np.concatenate([with_lines[:-1], cuts[:-1][parted]])
    ends = np.concatenate([with_lines[1:], cuts[1:][parted]])
    digests = range_hashes(words, starts, ends, WORD_BASE).view(np.int64)
    # Characters before each byte: continuation bytes do not start one.
    characters = np.concatenate([[0], np.cumsum((octets & 0xC0) != 0x80)])
    return digests, starts, ends, characters[first[starts]], characters[last[ends - 1]]


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Passages of at least ``min_words`` words that occurred before.

    Returns ``doc_id, start, end`` (characters of the original text), ``n_words`` and
    ``first_doc_id``, the least document that has a part of it first. Case and what stands
    between words do not matter. Null and empty texts, and rows without an id, give no passage;
    rows that repeat an id and text count as one document.
    """

    def work(doc_ids: list, texts: list) -> dict[str, list]:
        cut = [cut_units(t) for t in texts] or [cut_units("")]
        sizes = [len(c[0]) for c in cut]
        ids = np.repeat(np.array(doc_ids or [0], np.int64), sizes)
        return dict(zip(NAMES, (ids, *(np.concatenate(column) for column in zip(*cut, strict=True))), strict=True))

    schema = ", ".join(f"{name} bigint" for name in NAMES)
    units = stored(map_texts(id_and_text(docs.where("doc_id IS NOT NULL")), work, schema), "text-units")
    # Document and word as one number, since Spark would sort the whole table to find the least struct.
    # Hot digests combine to one row per task before the shuffle.
    place = F.col("doc_id").cast("decimal(19,0)") * F.lit(1 << 32) + F.col("first_word")
    least = units.groupBy("digest").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = least.withColumn("kept_word", F.expr(f"pmod(place, {1 << 32})")).select(
        "digest", F.expr(f"(place - kept_word) div {1 << 32}").alias("first_doc_id"), F.col("kept_word").cast("bigint")
    )
    later = units.join(kept, "digest").where("doc_id > first_doc_id OR first_word > kept_word").drop("digest", "kept_word")
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("_new", F.coalesce((F.col("first_word") > reached).cast("int"), F.lit(1))).withColumn(
        "run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max("last_word") - F.min("first_word")).alias("n_words"), F.min("first_doc_id").alias("first_doc_id"),
        )
        .where(F.col("n_words") >= min_words).drop("run")
    )


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str, own) -> str:
        kept, at = [], 0
        for span in sorted(own, key=lambda s: s["start"]):
            kept.append(text[at : span["start"]])
            at = span["end"]
        return "".join(kept) + text[at:]

    return pd.Series([t if s is None else cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``; null texts of such documents become empty."""
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(spans, docs["doc_id"] == F.col("_id"), "left")
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(without_spans(text_of(docs), F.col("_spans")))
    return joined.withColumn("_text", text).select(*(F.col("_text").alias("text") if c == "text" else docs[c] for c in docs.columns))
