"""Remove lines that repeat, exactly or within a few edits, an earlier line of the corpus.

A line may differ by one edit for every 15 characters, up to a limit, and never in a digit: "Answer: 41"
and "Answer: 57" say different things, and so do most short lines that are almost equal.

A segment-partition join finds the close lines. Cut a line into one segment more than the edits
allowed: any line within that many edits holds one of the segments unchanged, near its old place.
So every line is indexed under its segments and looked up under the substrings of each shorter
length that can be such a segment. Lines that meet are verified by a banded edit distance whose
cells are bits, computed for many pairs at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.grouping import bounded, neighbours, shared, whole_groups
from spikewatch.llm.storage import stored
from spikewatch.llm.texts import id_and_text, map_texts, text_of
from spikewatch.operators.components import connected_components

#: Distinct lines that one task remembers, so that a frequent line is not sent on again and again.
LINES_KEPT = 50_000
#: Bits of the filter that tells which lines met another.
MARKS = 1 << 24
#: Characters of line pairs verified at once.
CHUNK_CHARS = 4_000_000
#: Line pairs collected before they are verified: a few long ones take as long as many.
PAIRS = 2000
#: Characters that a line needs for each edit by which it may differ.
EDIT_CHARS = 15
#: Something other than white space, as Python's ``str.strip`` sees it.
SOME_TEXT = r"(?U)[^\s\x1c-\x1f]"
NO_DIGITS = re.compile(r"\D+")


def digest(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def text_lines(text: str) -> Iterator[tuple[int, str]]:
    """Number and stripped text of the lines that are not blank."""
    for number, line in enumerate(text.split("\n")):
        if line := line.strip():
            yield number, line


@lru_cache(maxsize=10_000)
def segment_places(size: int, edits: int) -> list[tuple[int, int, int]]:
    """Where a line of ``size`` characters can hold a segment: start, end and the segment's number."""
    places = []
    for length in range(max(size - edits, edits + 1), size + 1):
        longer, short = size - length, length // (edits + 1)
        first_long = edits + 1 - length % (edits + 1)
        for segment in range(edits + 1):
            start = segment * short + max(0, segment - first_long)
            width = short + (segment >= first_long)
            # With k edits before a segment, at most the rest can follow it.
            left = max(start - segment, start + longer - (edits - segment), 0)
            right = min(start + segment, start + longer + edits - segment, size - width)
            places += [(at, at + width, length * (edits + 1) + segment) for at in range(left, right + 1)]
    return places


def segment_keys(line: str, edits: int) -> set[int]:
    """Keys under which the line is indexed or looked up: length, segment and substring.

    A line of no more characters than ``edits`` has none: edits could turn it into any other such line.
    """
    return {xxhash.xxh3_64_intdigest(line[a:b], number) for a, b, number in segment_places(len(line), edits)}


def within_edits(lines: list[np.ndarray], left: np.ndarray, right: np.ndarray, edits: int) -> np.ndarray:
    """For each pair of lines, whether at most ``edits`` edits turn one into the other.

    Each bit of a word is one cell of the band around the diagonal, holding how the distance
    changes from its neighbour; a column takes a few word operations for all pairs together.
    """
    sizes = np.array([len(x) for x in lines])
    offsets = np.concatenate([[0], np.cumsum(sizes + 2 * edits)])
    # Unequal fillers around each line, so that the band may reach past its ends.
    letters = np.concatenate([np.concatenate([np.full(edits, -1), x, np.full(edits, -1)]) for x in lines])
    m, n = sizes[left], sizes[right]
    full = np.int64((1 << (2 * edits + 1)) - 1)
    up = np.full(len(left), ((1 << (edits + 1)) - 1) << edits, np.int64)
    down = np.zeros(len(left), np.int64)
    distance = np.where(np.abs(m - n) > edits, 3 * edits + 1, np.minimum(m, edits))
    active = np.flatnonzero(distance <= edits)
    for column in range(1, int(n.max(initial=0)) + 1):
        # A distance over the limit at the band's edge can still fall by as much on the way out.
        active = active[(n[active] >= column) & (distance[active] <= 3 * edits)]
        if not len(active):
            break
        letter = letters[offsets[right[active]] + edits + column - 1]
        equal = np.zeros(len(active), np.int64)
        base = offsets[left[active]] + column - 1
        for bit in range(2 * edits + 1):
            # Past the filler lies another line; those rows do not exist.
            inside = column - edits + bit <= m[active]
            equal |= ((letters[np.minimum(base + bit, len(letters) - 1)] == letter) & inside).astype(np.int64) << bit
        vp, vn = up[active], down[active]
        level = (((equal & vp) + vp) ^ vp) | equal | vn
        right_up, right_down = (vn | ~(level | vp)) & full, level & vp & full
        last = m[active] - column + edits  # the bit of the line's last row
        on_edge = last >= 2 * edits
        change = np.where(
            on_edge, 1 - (level >> 2 * edits & 1),
            (right_up >> np.maximum(last, 0) & 1) - (right_down >> np.maximum(last, 0) & 1),
        )
        distance[active] += change
        shifted = (level & full) >> 1
        up[active] = (right_down | ~(shifted | right_up)) & full
        down[active] = right_up & shifted
    return distance <= edits


def differing(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both lines without the beginning and end they share, which cost no edit."""
    size = min(len(a), len(b))
    other = a[:size] != b[:size]
    start = int(other.argmax()) if other.any() else size
    other = a[len(a) - size + start :][::-1] != b[len(b) - size + start :][::-1]
    end = int(other.argmax()) if other.any() else size - start
    return a[start : len(a) - end], b[start : len(b) - end]


def pair_marks(letters: np.ndarray) -> np.uint64:
    """A bit for each of 64 classes of letter pairs that the line has an odd number of.

    One edit takes away at most two letter pairs and adds two, so it flips at most four bits.
    """
    kinds = (letters[:-1] * 1_000_003 + letters[1:]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)
    return np.bitwise_xor.reduce(np.uint64(1) << kinds)


def digits_of(lines: list[str]) -> np.ndarray:
    """Digests of the numbers in each line."""
    return np.array([digest(NO_DIGITS.sub(" ", x).strip()) for x in lines], np.int64)


def edits_allowed(sizes: np.ndarray, digits: np.ndarray, left: np.ndarray, right: np.ndarray, edits: int) -> np.ndarray:
    """How many edits may lie between the lines of each pair; 0 where their digits differ."""
    return np.minimum(edits, np.minimum(sizes[left], sizes[right]) // EDIT_CHARS) * (digits[left] == digits[right])


def are_close(letters: list[np.ndarray], left: np.ndarray, right: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether each pair of lines is within its number of allowed edits."""
    found = np.zeros(len(left), bool)
    for edits in np.unique(allowed[allowed > 0]).tolist():
        at = np.flatnonzero(allowed == edits)
        parts = [part for x, y in zip(left[at], right[at], strict=True) for part in differing(letters[x], letters[y])]
        found[at] = within_edits(parts, np.arange(0, len(parts), 2), np.arange(1, len(parts), 2), edits)
    return found


def letters_of(lines: list[str]) -> list[np.ndarray]:
    return [np.frombuffer(t.encode("utf-32-le"), np.int32).astype(np.int64) for t in lines]


def collected(pairs: Iterator[tuple[np.ndarray, np.ndarray]], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs, joined to arrays of at least ``least``; only the last may be shorter."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= least:
            yield tuple(np.concatenate(side) for side in zip(*held, strict=True))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(side) for side in zip(*held, strict=True))


def close_lines(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Links between close lines of each group, no more than connect them.

    Lines already connected are not compared again, nor those whose letter pairs differ too much.
    """
    for starts, batch in whole_groups(batches):
        ids, node = np.unique(batch.column("digest").to_numpy(), return_inverse=True)
        texts = batch.column("line").to_pylist()
        lines, digits = letters_of(texts), digits_of(texts)
        sizes = np.array([len(x) for x in lines])
        marks = np.array([pair_marks(x) for x in lines], np.uint64)
        step = max(1, CHUNK_CHARS // max(map(len, lines)))
        root = np.arange(len(ids))

        def find(row: int, root=root) -> int:
            while root[row] != row:
                root[row] = row = root[root[row]]
            return row

        def candidates(starts=starts, node=node, marks=marks, root=root, sizes=sizes, digits=digits):
            for left, right in neighbours(starts, len(node) + 1):
                likely = np.bitwise_count(marks[left] ^ marks[right]) <= 4 * edits
                left, right = left[likely], right[likely]
                apart = root[node[left]] != root[node[right]]
                left, right = left[apart], right[apart]
                allowed = edits_allowed(sizes, digits, left, right, edits) > 0
                yield left[allowed], right[allowed]

        found = []
        for left, right in collected(candidates(), PAIRS):
            apart = root[node[left]] != root[node[right]]
            left, right = left[apart], right[apart]
            allowed = edits_allowed(sizes, digits, left, right, edits)
            for at in range(0, len(left), step):
                a, b = left[at : at + step], right[at : at + step]
                close = are_close(lines, a, b, allowed[at : at + step])
                for x, y in zip(node[a[close]].tolist(), node[b[close]].tolist(), strict=True):
                    if (p := find(x)) != (q := find(y)):
                        root[max(p, q)] = min(p, q)
                        found.append((ids[x], ids[y]))
                while (root[root] != root).any():
                    root[:] = root[root]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*found, strict=True)], ["a", "b"])


def marked(digests: DataFrame) -> bytes:
    """A bitmap of ``MARKS`` bits with one set for each digest, whatever their number."""
    at = F.pmod("digest", F.lit(MARKS)) + 1
    parts = digests.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)))
    found = bytearray(MARKS // 8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = bits
    return bytes(found)


def met_lines(docs: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """The ``key`` and ``digest`` of distinct lines that share a segment with another, and these lines by ``digest``."""

    def each_line(rows):
        seen: set[int] = set()

        def work(texts: list) -> dict[str, list]:
            new = []
            for text in texts:
                for _, line in text_lines(text):
                    if (own := digest(line)) not in seen:
                        if len(seen) >= LINES_KEPT:
                            seen.clear()
                        seen.add(own)
                        new.append((own, line))
            return rows(new)

        return work

    def keyed(new: list) -> dict[str, list]:
        long_enough = ((own, line) for own, line in new if len(line) >= EDIT_CHARS)
        pairs = [(key - (1 << 63), own) for own, line in long_enough for key in segment_keys(line, edits)]
        return {"key": [k for k, _ in pairs], "digest": [d for _, d in pairs]}

    texts = docs.select(text_of(docs).alias("text"))
    met = stored(shared(map_texts(texts, each_line(keyed), "key bigint, digest bigint"), "key"), "line-segments")
    wanted = stored(met.select("digest").distinct(), "met-lines")
    marks = docs.sparkSession.sparkContext.broadcast(marked(wanted))

    def named_line(new: list) -> dict[str, list]:
        # Most lines met no other; the marks drop nearly all of those before the join.
        likely = [(d, x) for d, x in new if marks.value[d % MARKS // 8] >> d % 8 & 1]
        return {"digest": [d for d, _ in likely], "line": [x for _, x in likely]}

    lines = map_texts(texts, each_line(named_line), "digest bigint, line string")
    named = stored(lines.join(wanted, "digest").groupBy("digest").agg(F.min("line").alias("line")), "line-texts")
    return met, named


def line_links(met: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Links ``a, b`` that connect those ``lines`` which are close."""
    return bounded(met.join(lines, "digest").select("key", "digest", "line"), "key", "digest").mapInArrow(
        lambda batches: close_lines(batches, edits), "a bigint, b bigint"
    )


def far_lines(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Those ``digest`` of ``pairs`` whose line is not close to the line of ``kept`` itself."""

    def work(digests: list, own: list, kept: list) -> dict[str, list]:
        letters, digits, half = letters_of(own + kept), digits_of(own + kept), len(own)
        left = np.arange(half)
        allowed = edits_allowed(np.array([len(x) for x in letters]), digits, left, left + half, edits)
        close = are_close(letters, left, left + half, allowed)
        return {"digest": [d for d, near in zip(digests, close.tolist(), strict=True) if not near]}

    kept_lines = lines.select(F.col("digest").alias("kept"), F.col("line").alias("kept_line"))
    named = pairs.join(lines, "digest").join(kept_lines, "kept").select("digest", "line", "kept_line")
    return map_texts(named, work, "digest bigint")


def line_classes(lines: DataFrame, docs: DataFrame, edits: int) -> DataFrame:
    """``digest`` and ``class`` of the lines that are close to another: the class is the line that stays.

    Links form chains, and lines at the ends of a chain may have little in common. So each line is
    compared with the earliest one of its chain. Those that are not close to it may still be close to
    each other, so they are linked again without the others, until no two lines that stay are close.
    """
    met, texts = met_lines(docs, edits)
    left, places, classes = texts, None, []
    while True:
        linked = connected_components(line_links(met, left, edits)).select(F.col("node").alias("digest"), "component")
        if places is None:
            first = lines.join(linked, "digest").groupBy("component", "digest").agg(F.min("place").alias("place"))
            places = first = stored(first, "line-places")
        else:
            first = places.drop("component").join(linked, "digest")
        kept = first.groupBy("component").agg(F.min(F.struct("place", "digest")).getField("digest").alias("kept"))
        pairs = stored(first.join(kept, "component").select("digest", "kept"), "line-pairs")
        far = stored(far_lines(pairs.where("digest != kept"), texts, edits), "far-lines")
        classes.append(pairs.join(far, "digest", "left_anti").select("digest", F.col("kept").alias("class")))
        if far.isEmpty():
            return stored(reduce(DataFrame.union, classes), "line-classes")
        left = stored(texts.join(far, "digest", "left_semi"), "lines-left")


def placed_repeats(docs: DataFrame, edits: int) -> DataFrame:
    """Lines that repeat an earlier one: ``place`` (``doc_id``, ``text`` digest, ``line_no``), ``digest`` and ``kept`` place."""
    place = "doc_id bigint, text bigint, line_no bigint"

    def work(doc_ids: list, texts: list, keys: list) -> dict[str, list]:
        rows = [(d, k, n, digest(line)) for d, t, k in zip(doc_ids, texts, keys, strict=True) for n, line in text_lines(t)]
        return {name: [r[i] for r in rows] for i, name in enumerate(("doc_id", "text", "line_no", "digest"))}

    texts = id_and_text(docs.where("doc_id IS NOT NULL"))
    lines = stored(map_texts(texts.withColumn("key", F.xxhash64("text")), work, f"{place}, digest bigint"), "text-lines")
    lines = lines.select(F.struct("doc_id", "text", "line_no").alias("place"), "digest")
    classed = lines.join(line_classes(lines, docs, edits), "digest", "left").withColumn("class", F.coalesce("class", "digest"))
    # A frequent line becomes one row per task before the shuffle. Stored, so that the join below has
    # a stage of its own, in which Spark can split hot classes.
    kept = stored(
        classed.groupBy("class").agg(F.min("place").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"), "kept-lines"
    )
    return classed.join(kept, "class").where("place != kept").select("place", "digest", "kept").distinct()


def repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """Lines that repeat an earlier one exactly or nearly.

    Returns ``doc_id, line_no`` (from 0), the ``digest`` of the line, and the place of the line
    that stays, ``kept_doc_id, kept_line_no``: the first of those alike. A line may differ from it by
    up to ``edits`` edits, one for every 15 characters, and by no digit; shorter lines repeat only
    equal ones. Outer white space does not matter. Blank lines, null texts and rows without an id
    are not judged. Equal rows count as one document.
    """
    return placed_repeats(docs, edits).select(
        "place.doc_id", "place.line_no", "digest",
        F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"),
    )


def drop_repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """``docs`` without their repeated lines; documents of which nothing is left are dropped.

    Documents without such lines stay as they are, null and empty texts too. Of two texts with one
    ``doc_id`` each loses only its own lines. Columns keep their names and order, whatever they are.
    """
    gone = placed_repeats(docs, edits).groupBy("place.doc_id", "place.text").agg(F.collect_set("place.line_no").alias("gone"))
    # The row travels as one value, so that its columns cannot clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(text_of(docs)).alias("text"))
    lines = F.split("row.text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda line, number: ~F.array_contains("gone", number.cast("bigint"))), "\n")
    joined = rows.join(gone, ["doc_id", "text"], "left").withColumn("left", F.when(F.col("gone").isNotNull(), left))
    cut = joined.where(F.col("gone").isNull() | F.col("left").rlike(SOME_TEXT))
    return cut.select(F.when(F.col("gone").isNull(), F.col("row")).otherwise(F.col("row").withField("text", F.col("left"))).alias("row")).select("row.*")
