"""Exact k-means over vectors of whole numbers that rarely measures a distance twice.

Each vector keeps, for every centroid, the distance it last measured and the round of that
measurement. Since then the centroid has moved by the length of its total displacement, which is
less than the sum of its steps when it turns back. The old distance less that displacement is a
lower bound of the new one. Only centroids whose bound does not exceed the distance to the vector's
own centroid are measured again. The result is that of measuring everything.

The vectors and their bounds are a table, written in the shared folder once a round. Centroids and
their history are few numbers, which go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikewatch.llm.storage import TurningTable

STATE = "vec_id bigint, point array<bigint>, cluster int, distance bigint, bounds array<float>, measured array<smallint>"
#: Vectors measured at once.
ROWS = 4096
#: Covers the rounding of square roots and sums in the bounds.
SLACK = 1e-6


def whole_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale``, rounded down.

    Vectors of another length, or with a null, infinite or undefined component, are left out.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    own = F.col("embedding").cast("array<double>")
    return vectors.where((F.size(own) == dimensions) & F.forall(own, finite)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(own, lambda x: F.floor(x * scale)).alias("point")
    )


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose id has the smallest digests, in that order: a sample that ``seed`` varies."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.where("vec_id IS NOT NULL").orderBy(drawn, "point").limit(clusters).collect()
    return np.array([r["point"] for r in rows], np.int64)


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, own: np.ndarray, bounds: np.ndarray, measured: np.ndarray, history: np.ndarray):
    """The nearest centroid of each point, the smaller number in a tie, and its squared distance.

    Updates ``bounds`` and ``measured`` where it has to measure again.
    """
    now, centroids = len(history) - 1, history[-1]
    moved = np.sqrt(((history - centroids) ** 2).sum(axis=2).astype(float)) * (1 + SLACK)
    best, cluster = squared(points, centroids[own]), own.copy()
    limit = np.sqrt(best.astype(float)) * (1 + SLACK) + SLACK
    for number in range(len(centroids)):
        near = bounds[:, number] - moved[measured[:, number], number] <= limit
        rows = np.flatnonzero(near | (own == number))
        exact = squared(points[rows], centroids[number])
        bounds[rows, number] = np.sqrt(exact.astype(float)) * (1 - SLACK)
        measured[rows, number] = now
        better = (exact < best[rows]) | ((exact == best[rows]) & (number < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = number, exact[better]
    return cluster, best


def assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The state after every vector has moved to its nearest centroid of the latest round."""
    fields, clusters = to_arrow_schema(StructType.fromDDL(STATE)), history.shape[1]

    def matrix(column: pa.Array, kind: type) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
        return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(start, ROWS) for start in range(0, whole.num_rows, ROWS)):
                points = matrix(batch.column("point"), np.int64)
                if len(history) == 1:
                    own = np.zeros(len(points), np.int64)
                    bounds, measured = np.zeros((len(points), clusters)), np.zeros((len(points), clusters), np.int64)
                else:
                    own = batch.column("cluster").to_numpy().astype(np.int64)
                    bounds, measured = matrix(batch.column("bounds"), float), matrix(batch.column("measured"), np.int64)
                cluster, best = nearest(points, own, bounds, measured, history)
                columns = [
                    batch.column("vec_id"), batch.column("point"), pa.array(cluster, pa.int32()), pa.array(best),
                    lists(bounds, pa.float32()), lists(measured, pa.int16()),
                ]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    return state.mapInArrow(run, STATE)


def centres(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean of each cluster's points, rounded down exactly; empty clusters stay where they are."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(before.shape, np.int64), np.zeros(len(before), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            np.add.at(sums, cluster, batch.column("point").flatten().to_numpy().reshape(len(cluster), -1))
            counts += np.bincount(cluster, minlength=len(before))
        for number in np.flatnonzero(counts).tolist():
            yield pa.RecordBatch.from_pydict(
                {"cluster": [number] * before.shape[1], "component": range(before.shape[1]),
                 "total": sums[number], "n": [counts[number]] * before.shape[1]},
                schema=pa.schema([("cluster", pa.int32()), ("component", pa.int32()), ("total", pa.int64()), ("n", pa.int64())]),
            )

    parts = state.select("cluster", "point").mapInArrow(totals, "cluster int, component int, total bigint, n bigint")
    exact = parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    after = before.copy()
    for row in exact.collect():  # one row for each component of each centroid
        after[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return after


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vec_id, embedding``, and the final centroids, one row each.

    Components are multiplied by ``scale`` and rounded down, so that every sum is exact and every run
    gives the same clusters. Each of ``rounds`` rounds assigns the vectors to the nearest centroid
    and moves the centroids to the rounded mean; one more assignment follows. The first table has
    ``vec_id``, ``cluster`` and ``distance``, the squared distance to the centroid, which must fit
    64 bits. Vectors of another length, and those with a null, infinite or undefined component, are
    left out. Repeated rows count each. Fewer vectors than ``clusters`` give fewer centroids. Vectors
    without an id are clustered but never drawn as a first centroid.
    """
    points = whole_points(vectors, dimensions, scale)
    first = first_centroids(points, clusters, seed)
    if not len(first):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).where("false"), first
    history, table = first[None], TurningTable(vectors.sparkSession, "vector-clusters")
    state = table.write(assign(points, history))
    for _ in range(rounds):
        history = np.concatenate([history, centres(state, history[-1])[None]])
        state = table.write(assign(state, history))
    return state.select("vec_id", "cluster", "distance"), history[-1]


def describe_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``members`` with the sum of distances in their cluster and in all, and a digest of its centroid."""
    spark = members.sparkSession
    # One row for each centroid.
    digests = spark.createDataFrame(
        [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string"
    ).select("cluster", F.sha2("components", 256).alias("centroid_sha256"))
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    return members.join(F.broadcast(inertia.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"), "centroid_sha256"
    )
