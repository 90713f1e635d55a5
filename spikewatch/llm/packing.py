"""Pack documents into fixed-length training sequences by cutting-stock column generation.

A document becomes its token ids and an end mark, cut into blocks of one sequence length and a
remainder. The histogram of block lengths, in classes a few tokens wide, is the demand of a
cutting-stock problem: patterns of classes that fit one sequence. A linear program chooses how
often to use each pattern; a knapsack over its prices finds the next pattern worth adding. The
rounded patterns then take their blocks by rank within each length class.

The histogram has at most ``length / CLASS_TOKENS`` entries whatever the size of the corpus, so
only the plan is made on the driver; counting, ranking and assignment are Spark jobs.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikewatch.llm.storage import stored
from spikewatch.llm.texts import ROWS, id_and_text

#: Vocabulary file inside the tokenizer folder: base64 token and rank on each line.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Description of the same tokenizer; its added tokens are matched in texts before anything else.
DESCRIPTION = "byte_bpe_50k.json"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Id that ends every document.
END_ID = 1
#: Width of a length class; a sequence wastes less than this many tokens per block.
CLASS_TOKENS = 8
#: Words whose ids one Python worker remembers.
WORDS_KEPT = 200_000

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " length_class int, part int, part_rank bigint"
)


class WordIds(dict):
    """Token ids of a space-led word as little-endian 32-bit integers, found on first use."""

    def __init__(self, encoding: tiktoken.Encoding, added: dict[str, int]):
        self.encoding, self.added = encoding, {token: number.to_bytes(4, "little") for token, number in added.items()}
        # Of tokens that begin alike the longest counts. Without any, nothing matches.
        tokens = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self.split = re.compile(f"({tokens or '(?!)'})").split

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = self.whole(" " + word)
        return found

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        # Every second part is an added token.
        parts = self.split(text)
        parts[1::2] = map(self.added.__getitem__, parts[1::2])
        parts[::2] = map(self.plain, parts[::2])
        return b"".join(parts)

    def plain(self, text: str) -> bytes:
        # A space before a non-space always starts a new word of the split pattern, so words
        # can be looked up one by one. Longer runs of white space need the whole text, and so may
        # a space at its end.
        if text.endswith(" ") or re.search(r" \s", text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


def added_tokens(description: bytes) -> dict[str, int]:
    """Added tokens of a tokenizer and their ids."""
    tokens = json.loads(description)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokens):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in tokens}


@lru_cache(maxsize=2)
def word_ids(vocabulary: bytes, description: bytes) -> WordIds:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return WordIds(encoding, added_tokens(description))


def tokenizer_files(folder: str) -> tuple[bytes, bytes]:
    """Vocabulary and description of the tokenizer."""
    return Path(folder, VOCABULARY).read_bytes(), Path(folder, DESCRIPTION).read_bytes()


def cut_documents(docs: DataFrame, tokenizer_dir: str, length: int) -> DataFrame:
    """One row per block of each document, with its rank among the partition's blocks of its class."""
    files = docs.sparkSession.sparkContext.broadcast(tokenizer_files(tokenizer_dir))
    fields = to_arrow_schema(StructType.fromDDL(PIECES))

    def cut(batches):
        words, part = word_ids(*files.value), TaskContext.get().partitionId()
        seen = [0] * (length // CLASS_TOKENS + 2)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                out = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(first, ROWS).columns), strict=True):
                    ids = words.encode(text) + END_ID.to_bytes(4, "little")
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        block = ids[4 * start : 4 * (start + length)]
                        kind = -(-len(block) // (4 * CLASS_TOKENS))
                        out.append((doc_id, start, len(block) // 4, zlib.crc32(block), total, kind, part, seen[kind]))
                        seen[kind] += 1
                columns = zip(*out, strict=True) if out else [[] for _ in fields]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields
                )

    return id_and_text(docs).mapInArrow(cut, PIECES)


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes that fits one sequence (unbounded knapsack).

    ``prices[c]`` is the value of a block of class ``c``; the capacity is ``len(prices) - 1``.
    """
    capacity = len(prices) - 1
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        with_each = prices[1 : room + 1] + value[room - 1 :: -1]
        choice[room] = best = int(with_each.argmax()) + 1
        value[room] = with_each[best - 1]
    pattern, room = np.zeros(capacity + 1, int), capacity
    while room:
        pattern[choice[room]] += 1
        room -= choice[room]
    return value[capacity], pattern * (prices > 0)


def cutting_patterns(demand: np.ndarray, tolerance: float = 1e-3) -> list[tuple[np.ndarray, float]]:
    """Solve the linear program: patterns and how often to use each, covering ``demand``.

    ``demand[c]`` blocks of class ``c`` are wanted. Columns are added until no pattern is worth
    adding, or the solution is within ``tolerance`` of the blocks' total length.
    """
    kinds, capacity = np.flatnonzero(demand), len(demand) - 1
    least = (1 + tolerance) * (demand @ np.arange(capacity + 1)) / capacity
    basis = np.diag(capacity // kinds).astype(float)
    amounts = demand[kinds] / (capacity // kinds)
    inverse = np.diag(1 / (capacity // kinds))
    steady, best_bound = np.zeros(capacity + 1), 0.0
    for step in range(50 * len(kinds)):
        worth = np.zeros(capacity + 1)
        worth[kinds] = inverse.sum(axis=0)
        # Prices swing from step to step; a mix with those of the best lower bound so far finds
        # useful patterns in far fewer steps. Where it finds none, the prices count alone.
        for mixed in (0.7 * steady + 0.3 * np.maximum(worth, 0), np.maximum(worth, 0)):
            value, pattern = best_pattern(mixed)
            if (bound := demand @ mixed / value) > best_bound:
                steady, best_bound = mixed / value, bound
            if gains := pattern @ worth > 1 + 1e-9:
                break
        if not gains or amounts.sum() <= max(least, (1 + tolerance) * best_bound):
            break
        column = pattern[kinds].astype(float)
        change = np.einsum("ij,j->i", inverse, column)
        ratio = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        amounts = np.maximum(amounts - ratio[leaves] * change, 0)
        amounts[leaves] = ratio[leaves]
        basis[:, leaves] = column
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    patterns = np.zeros((len(kinds), capacity + 1), int)
    patterns[:, kinds] = basis.T.round().astype(int)
    return list(zip(patterns, amounts, strict=True))


def plan_sequences(demand: np.ndarray) -> np.ndarray:
    """Whole sequences for every wanted block.

    Returns rows of (class, first rank, blocks per sequence, first sequence): from that rank on,
    that many blocks of the class go to each of the sequences that follow. Fractions of patterns
    are rounded down; the blocks left over are packed largest first.
    """
    left, taken, rows, sequences = demand.copy(), np.zeros_like(demand), [], 0

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal sequences
        for kind in np.flatnonzero(pattern):
            rows.append((kind, taken[kind], pattern[kind], sequences))
        taken[:] += pattern * times
        left[:] -= pattern * times
        sequences += times

    if not demand.any():
        return np.zeros((0, 4), np.int64)
    for pattern, amount in sorted(cutting_patterns(demand), key=lambda p: -p[1]):
        used = pattern > 0
        times = min(int(amount + 1e-6), int((left[used] // pattern[used]).min()))
        if times:
            use(pattern, times)
    while left.any():
        pattern, room = np.zeros_like(demand), len(demand) - 1
        while len(fits := np.flatnonzero(left[: room + 1] > pattern[: room + 1])):
            kind = fits[-1]
            count = min(left[kind] - pattern[kind], room // kind)
            pattern[kind] += count
            room -= count * kind
        used = pattern > 0
        use(pattern, int((left[used] // pattern[used]).min()))
    return np.array(sorted(rows), np.int64)


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """Assign every token of every document to a place in a sequence of ``length`` tokens.

    Returns one row per block: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. Sequences are gapless from offset 0 and padded at the end only. A null or empty
    text is the end mark alone; each row of a repeated ``doc_id`` is packed for itself; an empty
    table gives no rows; other columns are not read. ``length`` must be a multiple of
    ``CLASS_TOKENS``.
    """
    pieces = stored(cut_documents(docs, tokenizer_dir, length), "packing-pieces")
    # The histogram: one row per length class.
    counted = pieces.groupBy("part", "length_class").agg(F.count(F.lit(1)).alias("blocks"))
    demand = np.zeros(length // CLASS_TOKENS + 1, np.int64)
    for kind, blocks in counted.groupBy("length_class").agg(F.sum("blocks")).collect():
        demand[kind] = blocks
    plan = plan_sequences(demand)
    starts = (plan[:, 0] << 44) + plan[:, 1]

    @F.pandas_udf("bigint")
    def sequence_of(kind: pd.Series, rank: pd.Series) -> pd.Series:
        key = (kind.to_numpy().astype(np.int64) << 44) + rank.to_numpy()
        row = np.searchsorted(starts, key, side="right") - 1
        return pd.Series(plan[row, 3] + (key - starts[row]) // plan[row, 2])

    before = Window.partitionBy("length_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("part", "length_class", F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("earlier"))
    placed = pieces.join(offsets, ["part", "length_class"]).withColumn(
        "sequence_id", sequence_of("length_class", F.col("earlier") + F.col("part_rank"))
    )
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length_class"), "part", "part_rank")
    filled = F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(filled, F.lit(0)).alias("offset"),
    )
