"""Clustering vectors of whole numbers around centroids.

In each round every vector goes to its nearest centroid, and each centroid then moves to
the mean of its vectors. The nearest centroid is found with the threshold algorithm. For
every dimension the centroids are sorted by their component. From the vector's own value,
each list is walked outward, one centroid at a time in all lists together. Each centroid
met gets its exact distance, and the places reached in the lists bound the distance of all
centroids not met yet. The walk stops once that bound exceeds the best distance found.

Distances and means are exact: everything is a whole number, and only sums of tasks meet.

Defined results: vectors that are null, hold a null or differ in length from the centroids
take no part. Equally near centroids go by the smaller number, and a centroid without
vectors stays where it is. Repeated rows count as often as they occur. An empty table gives
an empty result. Components beyond LARGEST fail the job, as their distances could leave 64
bits. Columns other than the key and the vector are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.llm.common import stored

LARGEST = 2**26
_ROWS = 1_000
_FAR = np.int64(2**31)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, and its squared distance."""
    n, dimensions = vectors.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # A far value at both ends of every list stands for having passed all centroids.
    values = np.vstack([np.full(dimensions, -_FAR), np.take_along_axis(centroids, order, 0), np.full(dimensions, _FAR)])
    column = np.arange(dimensions)
    above = 1 + np.stack([np.searchsorted(values[1:-1, d], vectors[:, d]) for d in column], axis=1)
    below = above - 1
    met = np.zeros((n, len(centroids)), bool)
    best = np.full(n, np.iinfo(np.int64).max)
    nearest = np.zeros(n, np.int64)
    walking = np.arange(n)
    for _ in range(len(centroids)):
        own, up, down = vectors[walking], above[walking], below[walking]
        to_upper, to_lower = values[up, column] - own, own - values[down, column]
        upward = to_upper < to_lower
        reached = order[np.where(upward, up, down) - 1, column]
        above[walking] += upward
        below[walking] -= ~upward
        new = np.zeros((len(walking), len(centroids)), bool)
        np.put_along_axis(new, reached, True, axis=1)
        new &= ~met[walking]
        met[walking] |= new
        for number in range(len(centroids)):
            rows = np.flatnonzero(new[:, number])
            apart = own[rows] - centroids[number]
            distance, rows = np.einsum("ij,ij->i", apart, apart), walking[rows]
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < nearest[rows]))
            best[rows[nearer]], nearest[rows[nearer]] = distance[nearer], number
        frontier = np.minimum(to_upper, to_lower)
        walking = walking[np.einsum("ij,ij->i", frontier, frontier) <= best[walking]]
        if not len(walking):
            break
    return nearest, best


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for first in range(0, batch.num_rows, _ROWS):
        part = batch.slice(first, _ROWS)
        matrix = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
        if np.abs(matrix).max(initial=0) > LARGEST:
            raise ValueError(f"a component is beyond {LARGEST}")
        yield part, matrix


def _moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down. Each task sends one row for each centroid and dimension."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, matrix in _matrices(batch):
                nearest, _ = nearest_centroids(matrix, centroids)
                np.add.at(total, nearest, matrix)
                members += np.bincount(nearest, minlength=k)
        cluster, dimension = np.divmod(np.arange(k * dimensions), dimensions)
        columns = {"cluster": cluster, "dimension": dimension, "total": total.ravel(), "members": members[cluster]}
        yield pa.RecordBatch.from_pydict(columns)

    parts = table.select("vector").mapInArrow(sums, "cluster long, dimension long, total long, members long")
    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("total", "members")]
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(*exact).where("members > 0").collect():
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // int(row["members"])
    return moved


def cluster_vectors(table: DataFrame, first: Column, k: int, rounds: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The nearest centroid of every vector after ``rounds`` rounds.

    The first centroids are the ``k`` vectors with the smallest values of ``first``. Returns
    the key, ``cluster``, squared ``distance``, ``cluster_inertia`` and ``inertia`` (the
    distances summed over the cluster and over all), and ``centroid_sha256``, the digest of
    the centroid's components joined by commas. Centroids are k rows, so they go to all tasks.
    """
    spark = table.sparkSession
    whole = table.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector"), first.alias("first"))
    whole = whole.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    chosen = [r["vector"] for r in whole.orderBy(F.col("first").asc_nulls_last(), "vector").limit(k).collect()]
    if not chosen:
        chosen = [[0]]
    centroids = np.array([c for c in chosen if len(c) == len(chosen[0])], np.int64)
    whole = whole.where(F.size("vector") == centroids.shape[1]).select("key", "vector")
    for _ in range(rounds):
        centroids = _moved(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, matrix in _matrices(batch):
                nearest, distance = nearest_centroids(matrix, centroids)
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(nearest, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    schema = T.StructType([whole.schema["key"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = stored(whole.mapInArrow(assign, schema))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
