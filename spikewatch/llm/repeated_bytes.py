"""Remove every string of a given length that also occurs elsewhere in the corpus.

The strings are all suffixes of all texts, cut after ``length`` bytes. A radix sort orders them, the
most significant digit first; a group that one string is left of drops out, and the groups left
after the last digit are exactly the repeated strings.

The first digit is chosen by content, so that few rows carry it. Of the bytes in the first part of a
string, some eight hash least; the string's first digit is what follows from there. It lies in the
string whole, and neighbouring strings mostly share it, so they travel as one row. A group whose rows
are equal from the first byte of the first string to the last byte of the last one needs no more
digits. Only rows at the edges of a copied passage do: one of each kind takes its bytes along, and
each group is sorted to the end in its task. A group too large for that is dealt out by whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.grouping import whole_groups
from spikewatch.llm.storage import stored
from spikewatch.llm.texts import map_texts, text_of

#: Of every four string starts, the first digit begins within the first three quarters.
PART = 0.75
#: Strings of one text that are looked at together.
BLOCK = 1 << 20
#: Rows of the largest group that one task sorts.
GROUP_ROWS = 20_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def rows_of_strings(text: bytes, length: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of neighbouring strings whose first digit begins at the same place: first, last, place.

    ``part`` is the number of places at which the digit of a string can begin.
    """
    found = []
    for block in range(0, len(text) - length + 1, BLOCK):
        strings = min(BLOCK, len(text) - length + 1 - block)
        eights = np.ndarray((strings + part - 1,), "<u8", text, block, (1,))
        # The place in the low half lets the earliest of equal hashes win.
        least = (eights * SPREAD >> np.uint64(32) << np.uint64(32)) | np.arange(len(eights), dtype=np.uint64)
        width = 1
        while width < part:
            step = min(width, part - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        found.append((first + block, np.append(first[1:], strings) - 1 + block, place[first] + block))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def string_rows(texts: DataFrame, length: int) -> DataFrame:
    """``text`` (its digest), ``first`` and ``last`` string of each row, ``digit``, and ``whole``, a digest of all its bytes."""
    part = int(length * PART)
    digit = length - part + 1

    def digests(parts: Iterator[bytes], seeds: list[int]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, parts, seeds), np.uint64, len(seeds)).view(np.int64)

    def work(keys: list, bodies: list) -> dict[str, np.ndarray]:
        columns: dict[str, list] = {name: [] for name in ("text", "first", "last", "digit", "whole")}
        for key, body in zip(keys, bodies, strict=True):
            data = body.encode()
            first, last, place = rows_of_strings(data, length, part)
            columns["text"].append(np.full(len(first), key))
            columns["first"].append(first)
            columns["last"].append(last)
            columns["digit"].append(digests((data[p : p + digit] for p in place.tolist()), [0] * len(place)))
            wholes = (data[a:b] for a, b in zip(first.tolist(), (last + length).tolist(), strict=True))
            columns["whole"].append(digests(wholes, (place - first).tolist()))
        return {name: np.concatenate(parts) for name, parts in columns.items()}

    return map_texts(texts, work, "text bigint, first int, last int, digit bigint, whole bigint")


def repeated_strings(data: bytes, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at ``starts`` occur twice or more in their group: the remaining passes of the sort."""
    left = np.arange(len(starts))
    eights = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    for at in [*range(0, length - 7, 8), length - 8]:
        digits = eights[starts[left] + at]
        order = np.lexsort((digits, groups[left]))
        left, digits = left[order], digits[order]
        new = np.concatenate([[True], (digits[1:] != digits[:-1]) | (groups[left][1:] != groups[left][:-1])])
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        groups = groups.copy()
        groups[left] = group
        left = left[np.diff(first, append=len(left))[group] > 1]
        if not len(left):
            break
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


def spans_in_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of the repeated strings in rows of ``group, text, first, single, bytes``, sorted by group."""
    for starts, batch in whole_groups(batches):
        bodies = batch.column("bytes").to_pylist()
        strings = np.array([len(b) - length + 1 for b in bodies])
        places = np.concatenate([[0], np.cumsum([len(b) for b in bodies])])[:-1]
        row = np.repeat(np.arange(len(bodies)), strings)
        within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        single = batch.column("single").to_numpy(zero_copy_only=False)
        found = np.flatnonzero(repeated_strings(b"".join(bodies), places[row] + within, group[row], length) & single[row])
        if not len(found):
            continue
        new = np.concatenate([[True], (np.diff(found) != 1) | (np.diff(row[found]) != 0)])
        begin = found[new]
        end = found[np.append(np.flatnonzero(new)[1:], len(found)) - 1]
        first = batch.column("first").to_numpy()[row[begin]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("text").take(pa.array(row[begin])), pa.array(first + within[begin], pa.int32()),
             pa.array(first + within[end], pa.int32())],
            ["text", "first", "last"],
        )


def edge_spans(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings in those rows of ``kinds`` that equal no other as a whole."""
    sizes = kinds.groupBy("digit").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("least")).where("least = 1")
    wanted = stored(
        kinds.join(sizes, "digit").groupBy("one.text").agg(
            F.collect_list(F.struct("digit", "one.first", "one.last", (F.col("n") == 1).alias("single"), "size")).alias("rows")
        ),
        "edge-rows",
    )

    def work(keys: list, bodies: list, wanted_rows: list) -> dict[str, list]:
        out: list[tuple] = []
        for i, (key, body, rows) in enumerate(zip(keys, bodies, wanted_rows, strict=True)):
            # Copies of a text come one after the other; one of them is enough.
            if not i or key != keys[i - 1]:
                data = body.encode()
                out += [(r["digit"], key, r["first"], r["single"], r["size"], data[r["first"] : r["last"] + length]) for r in rows]
        return {name: [row[i] for row in out] for i, name in enumerate(("group", "text", "first", "single", "size", "bytes"))}

    edges = stored(
        map_texts(texts.join(wanted, "text"), work, "group bigint, text bigint, first int, single boolean, size bigint, bytes binary"),
        "edge-bytes",
    )
    small = edges.where(F.col("size") <= GROUP_ROWS).drop("size").repartition("group").sortWithinPartitions("group")
    sorted_here = small.mapInArrow(lambda b: spans_in_groups(b, length), "text bigint, first int, last int")

    at = F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
    strings = edges.where(F.col("size") > GROUP_ROWS).withColumn("at", at).select(
        "text", (F.col("first") + F.col("at")).alias("first"), "single", F.expr(f"md5(substring(bytes, at + 1, {length}))").alias("string")
    )
    twice = stored(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-strings")
    return sorted_here.unionByName(
        strings.where("single").join(twice, "string").select("text", "first", F.col("first").alias("last"))
    )


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``text`` and ``rows``, its distinct rows of repeated strings (``first`` and ``last`` string of each)."""
    rows = string_rows(texts.select("text", "body"), length)
    groups = stored(
        rows.groupBy("digit").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1").drop("n"),
        "shared-digits",
    )
    shared = stored(rows.join(groups, "digit"), "shared-rows")
    kinds = stored(
        shared.where("mixed").groupBy("digit", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("text", "first", "last")).alias("one")
        ),
        "row-kinds",
    )
    repeated = shared.where("mixed").join(kinds.where("n > 1").select("digit", "whole"), ["digit", "whole"])
    spans = [r.select("text", "first", "last") for r in (shared.where("NOT mixed"), repeated, edge_spans(texts, kinds, length))]
    return spans[0].union(spans[1]).union(spans[2]).groupBy("text").agg(F.collect_set(F.struct("first", "last")).alias("rows"))


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document less the bytes covered by a string of ``length`` bytes that also begins elsewhere.

    Texts are compared as UTF-8; a string may repeat in its own text, also overlapping itself, and
    never reaches from one text into the next. All copies go, the first one too. Returns ``doc_id``,
    ``n_bytes`` before, ``removed`` (``start`` and ``end`` of each gap, in order) and ``kept``, the bytes
    left, which may end inside a character. Null and short texts keep all they have. Every row gets
    a row, also where a ``doc_id`` repeats or is null; equal texts lose everything.
    """
    texts = docs.select("doc_id", text_of(docs).alias("body")).withColumn("text", F.xxhash64("body"))
    spans = stored(repeated_spans(texts.select("text", "body").where(F.octet_length("body") >= length), length), "repeated-spans")

    def work(doc_ids: list, bodies: list, spans: list) -> dict[str, list]:
        removed, kept, sizes = [], [], []
        for body, rows in zip(bodies, spans, strict=True):
            data, gaps = body.encode(), []
            for first, last in sorted((r["first"], r["last"]) for r in rows or ()):
                if gaps and first <= gaps[-1]["end"]:
                    gaps[-1]["end"] = max(gaps[-1]["end"], last + length)
                else:
                    gaps.append({"start": first, "end": last + length})
            ends = [0, *(g["end"] for g in gaps)]
            removed.append(gaps)
            kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(g["start"] for g in gaps), len(data)], strict=True)))
            sizes.append(len(data))
        return {"doc_id": doc_ids, "n_bytes": sizes, "removed": removed, "kept": kept}

    joined = texts.join(spans, "text", "left").select("doc_id", "body", "rows")
    return map_texts(joined, work, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
