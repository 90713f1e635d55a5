"""Connected components of a graph too large for one machine.

Every node points at the smallest node it knows of. In each step a node, and what it points at, take
over the smallest target within reach: the target of their target, or that of a neighbour's target.
Paths shorten by half in each step, so the number of steps grows with the logarithm of the longest
path. Each join has the targets, one row per node, on one side, so a node with very many neighbours
can be split over tasks.

Each step is written as files, whose size Spark knows: a small graph is joined by broadcast and read in
few tasks, instead of being shuffled over all partitions again and again.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.session import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, over any number of edges.

    ``edges`` has two columns of one orderable type, which may be a struct. Nodes without an edge to
    another node are left out, and so are edges with a null end.
    """
    spark = edges.sparkSession
    root = scratch_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    a, b = (F.col(c) for c in edges.columns)
    one_way = edges.where(a.isNotNull() & b.isNotNull() & (a != b)).select(a.alias("node"), b.alias("near"))
    links = written(one_way.union(one_way.select("near", "node")).distinct(), "links")
    targets = written(links.groupBy("node").agg(F.min("near").alias("near")).select(
        "node", F.least("node", "near").alias("target")
    ), "targets-0")
    for step in count(1):
        next_target = targets.select(F.col("node").alias("target"), F.col("target").alias("further"))
        reach = targets.join(next_target, "target")
        by_neighbour = links.join(reach.select(F.col("node").alias("near"), "further"), "near").groupBy("node").agg(
            F.min("further").alias("further")
        )
        offers = by_neighbour.join(targets, "node")
        moved = (
            reach.select("node", "further", F.col("target").alias("before"))
            .union(offers.select("node", "further", "target"))
            .union(offers.select("target", "further", F.lit(None)))
            .groupBy("node").agg(F.min("further").alias("target"), F.max("before").alias("before"))
        )
        # Two folders in turn: the one written now holds the targets before last, which nothing reads any more.
        steps = written(moved, f"targets-{step % 2}")
        targets = steps.select("node", "target")
        if steps.where("target != before").isEmpty():
            return targets.withColumnRenamed("target", "component")
