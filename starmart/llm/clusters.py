"""Centroid clustering of whole-numbered vectors with scalar lookup tables.

Components are whole numbers, so few different values occur in each dimension.
Every round tabulates the squared difference between each occurring value and
each centroid; a vector's distances are then sums of table rows, without any
multiplication. All sums are exact, so the result does not depend on how the
rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLUSTERS, ROUNDS, SCALE, WIDTH = 40, 5, 256, 64
ROWS = 8_192  # vectors whose distances are held at once
NARROW = 1 << 20  # below this size, sums over ROWS vectors of up to NARROW components fit 64 bits
LARGEST = float(1 << 60)  # of a component, before scaling


def whole(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of floor(SCALE * x); as Python numbers where a 64-bit sum could overflow."""
    flat = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if flat.size and np.abs(flat).max() >= NARROW:
        flat = np.array([int(x) for x in flat], object)
    else:
        flat = flat.astype(np.int64)
    return flat.reshape(len(column), -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of every vector, the smaller number on ties, and its squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), np.result_type(vectors, centroids))
    for values, centres in zip(vectors.T, centroids.T):
        occurring, at = np.unique(values, return_inverse=True)
        distances += ((occurring[:, None] - centres) ** 2)[at]
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-numbered vectors, at most ROWS at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            yield part.column(0), whole(part.column(1))


def _totals(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each cluster: the sums of its vectors' components, its rows and the sum of its distances. Tasks send sums only."""
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 2), object)
        for _, rows in _blocks(batches):
            cluster, distance = nearest(rows, centroids)
            for c in np.unique(cluster):
                own = cluster == c
                total[c] += np.array([*rows[own].sum(0).tolist(), int(own.sum()), int(distance[own].sum())], object)
        c, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c), pa.array(place), pa.array([str(x) for x in total[c, place]], pa.string())], names=["c", "place", "total"])

    out = np.zeros((k, width + 2), object)
    sums = vectors.mapInArrow(add_up, "c bigint, place bigint, total string").groupBy("c", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")))
    for c, place, total in sums.collect():  # one row per cluster and component at most
        out[c, place] = int(total)
    return out[:, :width], out[:, width], out[:, width + 1]


def _settled(centroids: np.ndarray) -> np.ndarray:
    """Centroids as 64-bit numbers where their distances to narrow vectors fit."""
    return centroids.astype(np.int64) if not centroids.size or np.abs(centroids).max() < NARROW else centroids


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = 2,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Group vectors by their nearest of ``clusters`` centroids after ``rounds`` rounds.

    The first centroids are the vectors whose keys come first by a salted hash.
    Each round assigns every vector to the nearest centroid (squared Euclidean
    distance, the smaller number on ties) and moves every centroid that has
    vectors to their mean, rounded down. Returns the key, ``cluster``,
    ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256``.

    Vectors take part if they have ``width`` components, all finite and below
    2^60 in size. Repeated rows count each time; a null key hashes as empty
    text. With fewer vectors than ``clusters``, each is a first centroid. A
    distance or sum too large for a long is null. Other columns are not read. An
    empty table gives an empty result.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(vector) == width)
    kept = vectors.select(key, vector).where(F.col(vector).isNotNull()).where(usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, vector).limit(clusters).select(vector).collect()
    numbers = [[int(np.floor(SCALE * float(x))) for x in row[0]] for row in first]
    centroids = _settled(np.array(numbers, object).reshape(len(first), width))
    for _ in range(rounds if first else 0):
        sums, rows, _ = _totals(kept, centroids)
        moved = [s // n if n else c for s, n, c in zip(sums, rows, centroids.astype(object))]
        centroids = _settled(np.array(moved, object))
    inertia = _totals(kept, centroids)[2] if first else np.zeros(0, object)
    long = lambda x: int(x) if x < 1 << 63 else None
    digests = pa.array([sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], pa.string())
    spread = pa.array([long(x) for x in inertia], pa.int64())
    total = long(inertia.sum())
    names = [key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _blocks(batches):
            cluster, distance = nearest(rows, centroids)
            cluster = pa.array(cluster, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids, cluster, pa.array([long(x) for x in distance.tolist()], pa.int64()), spread.take(cluster),
                 pa.array([total] * len(ids), pa.int64()), digests.take(cluster)], names=names)

    kind = vectors.schema[key].dataType.simpleString()
    return kept.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
                                   "centroid_sha256 string")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
