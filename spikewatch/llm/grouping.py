"""Compare the rows of groups whose size nothing bounds, in tasks whose size is bounded.

Similarity operators give each row several keys and compare only rows that share one. Most keys
are unique and some are shared by a large part of the table. :func:`shared` drops the unique
ones; :func:`bounded` cuts the large groups into blocks and lets each pair of blocks meet in a
group of its own, so that every two rows of a key still meet; :func:`whole_groups` hands complete
groups to a Python function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of one block of a large group.
BLOCK_ROWS = 2000


def shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` other rows have too; exact repeats of a row are dropped."""
    columns, position = rows.columns, rows.columns.index(key)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the latest row: whether it stays depends on the one after it
        last_stays = False
        for batch in batches:
            if last is not None:
                batch = pa.concat_batches([last, batch])
            arrays = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            same_key = arrays[position][1:] == arrays[position][:-1]
            repeat = same_key.copy()
            for values in arrays:
                repeat &= values[1:] == values[:-1]
            # A row is new if it differs from the one before; it is shared if a new row of its
            # key comes right before or after.
            new = np.concatenate([[True], ~repeat])
            kept = np.flatnonzero(new)
            keys = arrays[position][kept]
            with_next = np.concatenate([keys[1:] == keys[:-1], [False]])
            with_last = np.concatenate([[last_stays], keys[1:] == keys[:-1]])
            stays = with_next | with_last
            last, last_stays = batch.slice(kept[-1], 1), bool(with_last[-1])
            yield batch.take(pa.array(kept[:-1][stays[:-1]]))
        if last is not None and last_stays:
            yield last

    ordered = rows.repartition(key).sortWithinPartitions(key, *(c for c in columns if c != key))
    return ordered.mapInArrow(keep, rows.schema)


def bounded(rows: DataFrame, key: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace ``key`` by ``group`` so that no group has more than about ``2 * block_rows`` rows.

    Every two members of a key share a group. Rows of keys with up to ``2 * block_rows`` rows get
    one group; rows of a larger key get one for each other block of it. The result is dealt out
    and sorted by group.
    """
    large = (
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 2 * block_rows)
        .select(key, F.ceil(F.col("_size") / block_rows).cast("int").alias("_blocks"))
    )
    own = F.pmod(F.xxhash64(F.lit("block"), member), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda b: b != F.col("_own"))
    return (
        rows.join(large, key, "left")
        .withColumn("_own", F.coalesce(own, F.lit(0)))
        .withColumn("_other", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0))).otherwise(others)))
        .withColumn("group", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .select("group", *(c for c in rows.columns if c != key))
        .repartition("group")
        .sortWithinPartitions("group", member)
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Batches that end where a group ends, each with the first row of every group and its end."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held = batch if held is None else pa.concat_batches([held, batch])
        group = held.column("group").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        if len(starts) > 1:
            yield starts, held.slice(0, starts[-1])
            held = held.slice(starts[-1])
    if held is not None:
        yield np.array([0, held.num_rows]), held


def neighbours(starts: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All row pairs within groups of up to ``most`` rows, a distance of row numbers at a time."""
    sizes = np.diff(starts)
    group = np.repeat(np.arange(len(sizes)), sizes)
    small = sizes[group] <= most
    for step in range(1, most):
        left = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
        if not len(left):
            return
        yield left, left + step
