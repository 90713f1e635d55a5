"""Find benchmark items, also slightly edited ones, inside documents.

A window of each item's size slides over a document's words. The CGK random walk turns a window
into a string in which few edits make few differences: at each step it writes the current word
and moves on, or not, by a random bit of that word. Several hash tables sample a few steps each
and look the words found there up among the items' own walks. Whatever matches in any table is
verified by its exact edit distance. Longer items may have more edits, so each length gets tables
until they find nearly all of a trial set: its own items with as many random edits as are allowed.

Before that, a window is skipped if it has too many strange pairs, neighbouring words that stand
side by side in no item of its size. An edit makes at most two of them, so this loses nothing and leaves few
windows of ordinary text. An item at the end of a text may have lost words, so windows run past the
end. Each place there takes an edit of its own and makes one strange pair.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from spikewatch.llm.texts import ROWS, id_and_text, map_texts, text_of

WORD = re.compile(r"[^\W_]+")
#: Share of the trial items of each length that its tables must find, and how many are tried.
RECALL, TRIALS = 0.95, 400
#: Most sampled steps in a hash table. Where this many tables are too few, each samples fewer steps;
#: with one step each there are as many tables as it takes.
SAMPLES, TABLES = 3, 40
#: Steps for which random bits are drawn; longer walks use them again. Each table has its own order of them.
WALK_BITS = 256
#: Characters of items searched for at once; more items take further passes over the documents.
BLOCK_CHARS = 8_000_000


class Table(NamedTuple):
    """One hash table over the items of one length."""

    steps: np.ndarray  # sampled steps of the walk
    turns: np.ndarray  # for each step: the row of bits it uses
    bits: np.ndarray  # for each row and word: whether the walk moves on
    levels: list[np.ndarray]  # sorted keys of the items' first sampled word, first two, ...
    order: np.ndarray  # items by their last key


class ItemIndex(NamedTuple):
    words: dict[str, int]
    items: list[tuple[int, np.ndarray]]  # item id and its word numbers
    pairs: np.ndarray  # sorted codes of the neighbouring words of all items
    sizes: np.ndarray  # for each pair: one bit for each length of the items that have it
    tables: dict[int, list[Table]]  # by item length
    similarity: float


def allowed(length: int, similarity: float) -> int:
    return int(length * (1 - similarity) + 1e-9)


def pair_codes(words: np.ndarray) -> np.ndarray:
    """One number for each word and the one after it; unknown words are -1."""
    return (words[:-1] + 1 << 32) + words[1:] + 1


def size_bit(length: int) -> np.uint64:
    """Lengths 64 apart share a bit, which lets more windows through but loses none."""
    return np.uint64(1 << length % 64)


def walk(table: Table, words: np.ndarray, starts: np.ndarray, known: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks from ``starts``: their words at the sampled steps.

    With ``known``, walks are given up as soon as no item has the same words so far. Returns
    the starts left and their keys. A walk never leaves its window, which has a word for each step.
    """
    at, key, level = starts.copy(), np.zeros(len(starts), np.int64), 0
    for step in range(int(table.steps[-1]) + 1):
        word = words[at]
        if step == table.steps[level]:
            key = (key * 1_000_003 + word + 2) % (1 << 40)
            if known:
                keys = table.levels[level]
                met = keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key
                starts, at, key, word = starts[met], at[met], key[met], word[met]
                if not len(starts):
                    break
            else:
                table.levels.append(np.sort(key))
            level += 1
        at += table.bits[table.turns[step % WALK_BITS]][word]
    return starts, key


def edited_items(items: np.ndarray, edits: int, words: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Trial items, a row each, and the windows at their places after ``edits`` random edits."""
    before = items[random.integers(0, len(items), TRIALS)]
    after = random.integers(-1, words, before.shape)
    kinds, places, new = random.integers(0, 3, (TRIALS, edits)), random.random((TRIALS, edits)), random.integers(-1, words, (TRIALS, edits))
    for row, item in enumerate(before.tolist()):
        for kind, place, word in zip(kinds[row].tolist(), places[row].tolist(), new[row].tolist(), strict=True):
            at = int(place * len(item))
            # Replaced, inserted or deleted.
            item[at : at + (kind != 1)] = [word] if kind < 2 else []
        size = min(len(item), before.shape[1])
        after[row, :size] = item[:size]
    return before, after


def enough_tables(items: np.ndarray, own: np.ndarray, edits: int, bits: np.ndarray, random: np.random.Generator) -> list[Table]:
    """Tables over ``items``, a row each, that find ``RECALL`` of them after ``edits`` edits."""
    length = items.shape[1]
    trials = [t.ravel() for t in edited_items(items, edits, bits.shape[1] - 1, random)]
    for samples in range(SAMPLES, 0, -1):
        tables, missed = [], np.ones(TRIALS, bool)
        while missed.mean() > 1 - RECALL and (samples == 1 or len(tables) < TABLES):
            steps = np.unique(((np.arange(samples) + random.random(samples)) / samples * length).astype(int))
            made = Table(steps, random.permutation(WALK_BITS), bits, [], own)
            _, keys = walk(made, items.ravel(), np.arange(len(own)) * length, known=False)
            tables.append(made._replace(order=own[np.argsort(keys, kind="stable")]))
            before, after = (
                walk(made._replace(levels=[]), t, np.arange(TRIALS) * length, known=False)[1] for t in trials
            )
            missed &= before != after
        if missed.mean() <= 1 - RECALL:
            break
    return tables


def index_items(items: list[tuple[int, str]], similarity: float, seed: int = 7) -> ItemIndex:
    if not 0.5 <= similarity <= 1:
        raise ValueError("similarity must lie between 0.5 and 1: more edits leave too little to look up")
    numbers: dict[str, int] = {}
    coded = [
        (item, np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(text.lower())], np.int64))
        for item, text in items
    ]
    coded = sorted((c for c in coded if len(c[1])), key=lambda c: (len(c[1]), c[0]))
    codes = [pair_codes(words) for _, words in coded]
    pairs = np.unique(np.concatenate([np.zeros(1, np.int64), *codes]))
    sizes = np.zeros(len(pairs), np.uint64)
    for own in codes:
        sizes[np.searchsorted(pairs, own)] |= size_bit(len(own) + 1)
    index = ItemIndex(numbers, coded, pairs, sizes, {}, similarity)
    random = np.random.default_rng(seed)
    bits = random.integers(0, 2, (WALK_BITS, len(numbers) + 1), dtype=np.int8)
    lengths = np.array([len(words) for _, words in coded])
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        words = np.stack([coded[i][1] for i in own])
        index.tables[length] = enough_tables(words, own, allowed(length, similarity), bits, random)
    return index


def edit_distance(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Least edits that turn ``item`` into a beginning of ``text``, and that beginning's length."""
    row = np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for done, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        # Insertions run along the row: the least of earlier cells plus their distance.
        row = np.minimum.accumulate(np.concatenate([[done], best]) - steps) + steps
        if row.min() > most:
            return most + 1, 0
    end = int(row.argmin())
    return int(row[end]), end


def find_items(texts: list[str], index: ItemIndex) -> list[list[tuple[int, int, int, int]]]:
    """For each text the items in it: item id, first word, number of words, edits."""
    found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
    if not index.items or not texts:
        return found
    # All texts in one array, each followed by a gap that no window can bridge.
    gap = allowed(max(index.tables), index.similarity) + 1
    unknown = np.full(gap, -1)
    split = [np.fromiter(map(index.words.get, WORD.findall(t.lower()), repeat(-1)), np.int64) for t in texts]
    ends = np.cumsum([len(own) + gap for own in split])
    words = np.concatenate([part for own in split for part in (own, unknown)])
    inside = np.ones(len(words), bool)
    inside[(ends[:, None] - np.arange(1, gap + 1)).ravel()] = False
    codes = pair_codes(words)
    places = np.minimum(np.searchsorted(index.pairs, codes), len(index.pairs) - 1)
    sizes = np.where(index.pairs[places] == codes, index.sizes[places], np.uint64(0))
    tried = set()
    for length, tables in index.tables.items():
        most = allowed(length, index.similarity)
        total = np.concatenate([[0], np.cumsum(sizes & size_bit(length) == 0, dtype=np.int32)])
        likely = np.flatnonzero(total[length - 1 :] - total[: max(0, len(total) - length + 1)] <= 2 * most)
        likely = likely[inside[likely]]
        for table in tables if len(likely) else ():
            starts, keys = walk(table, words, likely, known=True)
            first = np.searchsorted(table.levels[-1], keys, side="left")
            last = np.searchsorted(table.levels[-1], keys, side="right")
            for start, a, b in zip(starts.tolist(), first, last, strict=True):
                for number in table.order[a:b].tolist():
                    if (start, number) in tried:
                        continue
                    tried.add((start, number))
                    text = int(np.searchsorted(ends, start, side="right"))
                    item, own = index.items[number]
                    edits, size = edit_distance(own, words[start : min(start + length + most, ends[text] - gap)], most)
                    if edits <= most:
                        found[text].append((item, int(start - (ends[text - 1] if text else 0)), size, edits))
    best = []
    for hits in found:
        # Windows a word or two apart find the same place; keep the closest for each item.
        closest: dict[int, tuple] = {}
        for hit in sorted(hits, key=lambda h: (h[3], h[1])):
            closest.setdefault(hit[0], hit)
        best.append(sorted(closest.values()))
    return best


def item_blocks(items: DataFrame, similarity: float) -> Iterator[ItemIndex]:
    """Indexes over the benchmark, a bounded number of characters in each, made one at a time.

    The benchmark is a stated set of queries; the documents are scanned once for each index.
    Items without a word or an id are left out, and equal rows count once.
    """
    block, size = [], 0
    rows = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    for item, text in rows.orderBy("item_id", "text").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield index_items(block, similarity)
            block, size = [], 0
    if block:
        yield index_items(block, similarity)


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items inside documents: one row per document and item.

    Returns ``doc_id, item_id, first_word, n_words, edits``; words are runs of letters and digits
    in lower case, from 0. An item counts as found where at most ``1 - similarity`` of its words
    are edited. Documents without one give no row, nor do null or empty texts.
    """
    schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, edits bigint"
    results = None
    for index in item_blocks(items, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(doc_ids: list, texts: list, shared=shared) -> dict[str, list]:
            rows = [(d, *hit) for d, hits in zip(doc_ids, find_items(texts, shared.value), strict=True) for hit in hits]
            names = ("doc_id", "item_id", "first_word", "n_words", "edits")
            return dict(zip(names, map(list, zip(*rows, strict=True)) if rows else [[] for _ in names], strict=True))

        block = map_texts(id_and_text(docs), work, schema)
        results = block if results is None else results.union(block)
    return docs.sparkSession.createDataFrame([], schema) if results is None else results


def without_items(shared: Broadcast) -> Callable[[Column], Column]:
    """A function that tells whether a text holds none of the items of one index."""

    @F.pandas_udf(BooleanType())
    def clean(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        hits = [h for i in range(0, len(values), ROWS) for h in find_items(values[i : i + ROWS], shared.value)]
        return pd.Series([not h for h in hits], dtype=bool)

    return clean


def drop_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for index in item_blocks(items, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = docs.where(without_items(shared)(text_of(docs)))
    return docs
