"""Run a Python function over the texts of a table, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed over at once, so that a task holds few of its texts as Python strings.
ROWS = 256
#: Byte tables that lower A-Z and leave every other byte of a UTF-8 text alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def map_texts(rows: DataFrame, work: Callable[..., dict[str, list]], schema: str) -> DataFrame:
    """Replace ``rows`` by what ``work`` makes of them.

    ``work`` gets one list per column of ``rows`` and returns a dict of columns that fits
    ``schema``; it may return more or fewer rows than it got. Arrow carries the values, so
    64-bit ids stay exact next to nulls.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                columns = [c.to_pylist() for c in batch.slice(start, ROWS).columns]
                yield pa.RecordBatch.from_pydict(work(*columns), schema=fields)

    return rows.mapInArrow(run, schema)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select("doc_id", text_of(docs).alias("text"))


def text_of(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))
