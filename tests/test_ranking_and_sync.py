"""Global ranks with heavy ties, and store syncs that were stopped half way."""

import random
import tempfile
from dataclasses import dataclass

import pytest

from spikewatch.operators.ranking import global_rank
from spikewatch.plans import archive as A
from spikewatch.plans import daily as D
from spikewatch.sources.relational import ParquetStore


@pytest.mark.parametrize("shared", [0, 5, 1900])
def test_rank_with_one_value_shared_by_most_rows(spark, shared):
    rng = random.Random(shared)
    values = [7] * shared + [rng.choice([None, *range(12)]) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, total bigint").repartition(8)
    ranked = global_rank(rows, "total")
    want = {(i, v, None if v is None else 1 + sum(x is not None and x > v for x in values)) for i, v in enumerate(values)}
    assert {tuple(r) for r in ranked.collect()} == want
    assert ranked.columns == ["id", "total", "rank"]


def test_rank_of_nothing(spark):
    assert global_rank(spark.createDataFrame([], "id int, total bigint"), "total").count() == 0
    assert [r["rank"] for r in global_rank(spark.createDataFrame([(1, None)], "id int, total bigint"), "total").collect()] == [None]


@dataclass
class FailingStore(ParquetStore):
    """Stops after appending about half the rows, as a database without a transaction may."""

    def append(self, df):
        super().append(df.where("hash(word) % 2 = 0"))
        raise ConnectionError


def test_stopped_sync_is_completed(spark, sf0001):
    root = tempfile.mkdtemp(prefix="sync-")
    daily = A.daily_mentions(spark, sf0001)
    days = sorted(r.date for r in daily.select("date").distinct().collect())
    old = daily.where(daily.date == days[0]).selectExpr("date", "word", "cast(1 as int) total_mentions", "'old' load_id")
    old.write.parquet(f"{root}/store")
    store = ParquetStore(f"{root}/store")
    with pytest.raises(ConnectionError):
        D.relational_store_sync(spark, sf0001, "first", days[:3], FailingStore(store.path), f"{root}/ledger")
    half = store.read(spark).count()
    for run in ("second", "third"):
        D.relational_store_sync(spark, sf0001, run, days[:4], store, f"{root}/ledger")
        rows = store.read(spark)
        counted = {(r.date, r.word): r.mentions for r in daily.where(daily.date.isin(days[1:4])).collect()}
        assert {(r.date, r.word): r.total_mentions for r in rows.where("load_id != 'old'").collect()} == counted
        assert rows.count() == len(counted) + old.count() > half > old.count()
    loads = {(r.date, r.load_id) for r in rows.select("date", "load_id").distinct().collect()}
    assert loads == {(days[0], "old"), (days[1], "first"), (days[2], "first"), (days[3], "second")}
