"""Near-duplicate documents by SimHash fingerprints, joined on a grid of segment bit counts.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles' hashes
have it. To find fingerprints a few bits apart without comparing all of them, each is embedded as
the bit counts of 32 two-bit segments. The Manhattan distance of two such vectors never exceeds
the Hamming distance of the fingerprints. So with the segments dealt into ``distance + 3``
regions, two fingerprints within ``distance`` have equal counts in at least three of them: they
share a cell of the grid over some three regions. Rows of a cell are compared by the bound first,
then exactly.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.grouping import bounded, neighbours, shared, whole_groups
from spikewatch.llm.storage import stored
from spikewatch.llm.texts import LOWER, map_texts, text_of
from spikewatch.operators.components import connected_components

HASH_SEED = 42
#: Shingles whose hash bits are counted at once.
CHUNK = 1 << 16
#: Cells with more rows than this are searched from row to row instead of pair by pair.
SMALL_CELL = 8
EVEN_BITS = 0x5555555555555555


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the lower-cased text as a signed 64-bit integer; zero without words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, len(shingles))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        octets = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text`` (a digest of it) and ``fingerprint`` (signed 64-bit) of every row."""

    def work(doc_ids: list, texts: list, keys: list) -> dict[str, list]:
        return {"doc_id": doc_ids, "text": keys, "fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    texts = docs.select("doc_id", text_of(docs).alias("body")).withColumn("text", F.xxhash64("body"))
    return map_texts(texts, work, "doc_id bigint, text bigint, fingerprint bigint")


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments, each written as that many low bits of its segment.

    In this form the Manhattan distance of two vectors is the number of differing bits.
    """
    even = np.uint64(EVEN_BITS)
    either, both = (prints | prints >> np.uint64(1)) & even, (prints & prints >> np.uint64(1)) & even
    return either | both << np.uint64(1)


def grid_masks(distance: int) -> list[int]:
    """Bit masks of every three of the ``distance + 3`` regions that the segments are dealt into."""
    edges = [2 * (32 * i // (distance + 3)) for i in range(distance + 4)]
    regions = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b | c for a, b, c in combinations(regions, 3)]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect every two rows of ``id, fingerprint`` within ``distance`` bits.

    Rows must have distinct fingerprints. Dense cells give a spanning forest of their links
    rather than all pairs, which leaves the same components.
    """
    masks = grid_masks(distance)

    def cells(batches):
        for batch in batches:
            ids, own = batch.columns
            counts = segment_counts(own.to_numpy().view(np.uint64))
            for number, mask in enumerate(masks):
                cell = ((counts & np.uint64(mask)) + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), ids, own], ["cell", "id", "fingerprint"])

    def link(batches):
        for starts, batch in whole_groups(batches):
            ids = batch.column("id").to_numpy()
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            counts, found = segment_counts(own), []
            for left, right in neighbours(starts, SMALL_CELL):
                close = np.bitwise_count(counts[left] ^ counts[right]) <= distance
                left, right = left[close], right[close]
                close = np.bitwise_count(own[left] ^ own[right]) <= distance
                found.append((ids[left[close]], ids[right[close]]))
            for first, last in zip(starts, starts[1:], strict=False):
                if last - first > SMALL_CELL:
                    found += spanning_links(ids[first:last], own[first:last], distance)
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    celled = prints.select("id", "fingerprint").mapInArrow(cells, "cell bigint, id bigint, fingerprint bigint")
    return bounded(shared(celled, "cell"), "cell", "id").mapInArrow(link, "a bigint, b bigint").distinct()


def spanning_links(ids: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of a search through one cell: each row is reached once."""
    links, unseen, queue = [], np.arange(1, len(ids)), [0]
    while len(unseen):
        at = queue.pop() if queue else unseen[0]
        near = np.bitwise_count(prints[unseen] ^ prints[at]) <= distance
        reached = unseen[near]
        others = reached[reached != at]
        if len(others):
            links.append((np.full(len(others), ids[at]), ids[others]))
            queue.extend(others.tolist())
        unseen = unseen[~near]
    return links


def grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``doc_id``, ``text`` digest and ``fingerprint`` of every row, and its ``group``: one fingerprint of it."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    # Exact copies and texts of one fingerprint collapse here, so later steps see each once.
    distinct = stored(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    links = near_links(distinct.withColumn("id", F.col("fingerprint")), distance)
    groups = stored(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint-groups")
    return prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint")).drop("component")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` that is reachable over links of at most ``distance`` differing bits. Null, empty
    and wordless texts have fingerprint zero and are linked like any other. Every row gets a row,
    also where a ``doc_id`` repeats or is null; a group without any id has a null component.
    """
    rows = grouped(docs, shingle_words, distance)
    first = stored(rows.groupBy("group").agg(F.min("doc_id").alias("component_id")), "first-documents")
    return rows.join(first, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest ``doc_id``.

    Each row is judged by its own text, also where ids repeat; rows without an id come last. Of equal
    rows one stays. Columns keep their names and order, whatever they are.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text")
    kept = stored(
        grouped(docs, shingle_words, distance).groupBy("group").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.text"),
        "kept-documents",
    )
    # The row travels as one value, so that its columns cannot clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(text_of(docs)).alias("own"))
    same = F.col("id").eqNullSafe(kept["doc_id"]) & (F.col("own") == kept["text"])
    copies = Window.partitionBy("id", "own").orderBy(F.lit(0))
    chosen = rows.join(kept, same, "left_semi").withColumn("copy", F.row_number().over(copies))
    return chosen.where("copy = 1").select("row.*")
