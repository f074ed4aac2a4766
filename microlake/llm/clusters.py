"""K-means over integer vectors, with bounds that spare most vectors a scan of all centroids.

Each vector keeps an upper bound of the distance to its own centroid and a lower bound of the
distance to every other one.  While the upper bound is the smaller, the vector cannot change its
cluster; only the others are compared with all centroids, in exact integers.

When centroids move, the upper bound grows by the drift of the vector's own centroid.  The lower bound
shrinks by less than the drift of the others: all vectors of a cluster lie in a sphere around its
centroid, and how much nearer a moved centroid can have come to a point depends on the direction in
which the point lies.  For a centroid that moves from p by d, a point x seen from p at the angle a to
the movement has |x-p| - |x-p'| <= |d| cos(a).  The least angle within the sphere is found in the
plane through the sphere's centre and the movement.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microlake.session import ensure_checkpoint_dir

#: Beyond this size of a component, squared distances of vectors of 256 components may not fit in a long.
LARGEST_COMPONENT = 1 << 26
#: Up to this size of a component, squared distances are exact in doubles.
_EXACT_IN_DOUBLES = 1 << 21
#: Bounds within this share of each other count as equal, so that rounding never decides.
_SLACK = 1e-9


@dataclass(frozen=True)
class Movement:
    """Centroids after a round, and by how much the bounds of each cluster's vectors loosen."""

    centroids: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> Movement:
    """How the bounds of vectors change that lie within `radius` of the `old` centroids."""
    a, b = old.astype(np.float64), new.astype(np.float64)
    drift = np.linalg.norm(b - a, axis=1)
    k = len(a)
    lower = np.full(k, -np.inf)
    for i in range(k):
        for j in range(k):
            if i == j:
                continue
            loss = drift[j]
            apart = np.linalg.norm(a[i] - a[j])
            if drift[j] > 0 and radius[i] < apart:  # else the sphere holds p, and any angle is possible
                along = np.clip((a[i] - a[j]) @ (b[j] - a[j]) / (apart * drift[j]), -1, 1)
                angle = max(np.arccos(along) - np.arcsin(radius[i] / apart), 0)
                loss = drift[j] * np.cos(angle) + _SLACK * (drift[j] + apart)
            lower[i] = max(lower[i], loss)
    return Movement(new, drift, lower)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= _EXACT_IN_DOUBLES // int(np.sqrt(vectors.shape[1]) + 1):
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _assigned(rows: DataFrame, size: int, move: Movement) -> DataFrame:
    """`rows` with clusters and bounds after the centroids have moved; a null cluster is assigned anew."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["_vector"], size)
            cluster = batch["_cluster"].fill_null(-1).to_numpy(zero_copy_only=False).copy()
            upper = batch["_upper"].to_numpy(zero_copy_only=False) + move.upper[cluster]
            lower = batch["_lower"].to_numpy(zero_copy_only=False) - move.lower[cluster]
            unsure = np.flatnonzero((cluster < 0) | ~(upper * (1 + _SLACK) + _SLACK < lower))
            if len(unsure):
                squared = _squared_distances(vectors[unsure], move.centroids)
                nearest = squared.argmin(1)  # the smaller number of equal ones
                own = squared[np.arange(len(unsure)), nearest]
                squared[np.arange(len(unsure)), nearest] = np.iinfo(np.int64).max
                cluster[unsure], upper[unsure], lower[unsure] = nearest, np.sqrt(own), np.sqrt(squared.min(1))
            new = {"_cluster": pa.array(cluster, pa.int32()), "_upper": pa.array(upper), "_lower": pa.array(lower)}
            yield pa.RecordBatch.from_arrays([new.get(n, batch[n]) for n in batch.schema.names], batch.schema.names)

    return rows.mapInArrow(assign, rows.schema)


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest SHA-256 with the seed."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256)
    first = vectors.orderBy(mark.asc_nulls_last(), "_id", "_vector").select("_vector").limit(k).collect()
    return np.array([r[0] for r in first], np.int64)


def cluster_vectors(vectors: DataFrame, size: int, k: int = 8, rounds: int = 10, seed: int = 3, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Exact k-means: `id_col`, `cluster`, squared `distance`, `cluster_inertia`, `inertia` and `centroid_sha256`.

    Vectors are arrays of `size` whole numbers.  Rows whose vector is null, of another length, or holds a
    null or a number beyond +-`LARGEST_COMPONENT` take no part and are not returned; of fewer than k
    vectors each is a centroid at first.  Repeated rows each count; equal distances go to the smaller
    cluster number; an empty cluster keeps its centroid.  A centroid is the floor of its vectors' mean.
    Other columns are left out.  The driver holds k centroids, never a vector's row.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    x = F.col(vector_col).cast("array<bigint>")
    fits = (F.size(x) == size) & F.forall(x, lambda v: v.between(-LARGEST_COMPONENT, LARGEST_COMPONENT))
    kept = vectors.where(F.coalesce(fits, F.lit(False))).select(F.col(id_col).alias("_id"), x.alias("_vector"))
    centroids = _first_centroids(kept, k, seed)
    unknown = F.lit(None)
    rows = kept.select("_id", "_vector", unknown.cast("int").alias("_cluster"), F.lit(0.0).alias("_upper"), F.lit(0.0).alias("_lower"))
    if not len(centroids):
        return _described(rows.select("_id", "_cluster", F.lit(0).cast("bigint").alias("_distance")), {}, [], id_col)
    still = np.zeros(len(centroids))
    move = Movement(centroids, still, still)
    sums = [F.sum(F.get("_vector", F.lit(i))).alias(f"s{i}") for i in range(size)]
    held = None
    for _ in range(rounds):
        # kept with its lineage: what a lost executor held is worked out again from the vectors
        rows = _assigned(rows, size, move).persist(StorageLevel.MEMORY_AND_DISK)
        found = rows.groupBy("_cluster").agg(F.count("*").alias("n"), F.max("_upper").alias("radius"), *sums).collect()
        if held is not None:
            held.unpersist()
        held = rows
        new, radius = centroids.copy(), np.zeros(len(centroids))
        for row in found:
            new[row["_cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
            radius[row["_cluster"]] = row["radius"]
        move, centroids = loosening(centroids, new, radius * (1 + _SLACK)), new
    final = _with_distances(_assigned(rows, size, move), size, centroids).checkpoint()
    held.unpersist()
    inertia = {r["_cluster"]: r["s"] for r in final.groupBy("_cluster").agg(F.sum("_distance").alias("s")).collect()}
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return _described(final, inertia, marks, id_col)


def _with_distances(rows: DataFrame, size: int, centroids: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch["_vector"], size) - centroids[batch["_cluster"].to_numpy()]
            yield pa.RecordBatch.from_arrays([batch["_id"], batch["_cluster"], pa.array((apart * apart).sum(1), pa.int64())], ["_id", "_cluster", "_distance"])

    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"_id {kind}, _cluster int, _distance bigint")


def _described(final: DataFrame, inertia: dict[int, int], marks: list[str], id_col: str) -> DataFrame:
    def by_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("_cluster"))

    return final.select(
        F.col("_id").alias(id_col), F.col("_cluster").alias("cluster"), F.col("_distance").alias("distance"),
        by_cluster([inertia.get(i, 0) for i in range(len(marks))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        by_cluster(marks, "string").alias("centroid_sha256"),
    )
