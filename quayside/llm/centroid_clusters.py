"""Clusters of integer vectors around centroids, found without comparing every pair in full.

Vectors are rotated once to their principal axes.  Each keeps its leading rotated
coordinates and the length of the rest.  The distance over those coordinates plus
the squared difference of the rests' lengths is never above the true distance, so
most centroids are ruled out by a few numbers; those left are compared in whole
numbers, which makes the result exact.

Only sums per cluster and the centroids themselves reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import materialize, read_table

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
# Rotated coordinates that are stored for each vector.
LEADING = 12
# Components up to this size give squared distances that fit 64 bits.
MAX_COMPONENT = 1 << 27


@dataclass
class Rotation:
    """The leading principal axes, as columns, and the point they start from."""

    axes: np.ndarray
    origin: np.ndarray

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of what they leave out."""
        centred = vectors - self.origin
        leading = centred @ self.axes
        rest = np.einsum("ij,ij->i", centred, centred) - np.einsum("ij,ij->i", leading, leading)
        return leading, np.sqrt(np.maximum(rest, 0))


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid; among equals the smallest number."""
    centre_leading, centre_rest = rotation.project(centroids)
    bounds = (rest[:, None] - centre_rest) ** 2
    for i in range(leading.shape[1]):
        bounds += (leading[:, i, None] - centre_leading[:, i]) ** 2
    sizes = (leading**2).sum(1) + rest**2
    bounds -= 1e-9 * (sizes[:, None] + (centre_leading**2).sum(1) + centre_rest**2) + 1e-6  # for rounding
    rows = np.arange(len(vectors))
    likely = bounds.argmin(1)
    found = ((vectors - centroids[likely]) ** 2).sum(1)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, likely] = found
    left = bounds <= found[:, None]
    left[rows, likely] = False
    row, centre = np.nonzero(left)
    distances[row, centre] = ((vectors[row] - centroids[centre]) ** 2).sum(1)
    cluster = distances.argmin(1)
    return cluster, distances[rows, cluster]


def whole_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS,
                  scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component x as the whole number floor(scale * x).

    Vectors of another length or with a component that is null, NaN or infinite are left out.
    A component beyond MAX_COMPONENT fails the job, as its distances would not fit 64 bits.
    """
    vector = F.col(vector_col)
    sound = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def whole(x):
        scaled = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.lit(f"a vector has a component beyond {MAX_COMPONENT} in whole numbers"))
        return F.when(F.abs(x.cast("double") * scale) < MAX_COMPONENT, scaled).otherwise(too_large.cast("long")).cast("int")

    return table.where(sound).select(F.col(id_col).alias("vec_id"), F.transform(vector, whole).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_rotation(vectors: DataFrame, dimensions: int, leading: int = LEADING) -> Rotation:
    """Principal axes of all vectors, from sums of products added up in Spark."""

    def products(batches):
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            if len(batch):
                rows = np.column_stack([np.ones(len(batch)), _matrix(batch.column(0))])
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    rows = vectors.select("vector").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((dimensions + 1) ** 2)
    for row in rows:
        total[row["place"]] = row["total"]
    total = total.reshape(dimensions + 1, -1)
    origin = total[0, 1:] / max(total[0, 0], 1)
    spread = total[1:, 1:] / max(total[0, 0], 1) - np.outer(origin, origin)
    return Rotation(np.linalg.eigh(spread)[1][:, ::-1][:, :leading], origin)


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; a null id comes last, and equal ids go by vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("vector")).astype(np.int64)
    return vectors, *nearest(vectors, _matrix(batch.column("leading")), batch.column("rest").to_numpy(), centroids, rotation)


def moved_centroids(points: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    shape = centroids.shape

    def sums(batches):
        totals, counts = np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)
        for batch in batches:
            if len(batch):
                vectors, cluster, _ = _assigned(batch, centroids, rotation)
                np.add.at(totals, cluster, vectors)
                counts += np.bincount(cluster, minlength=shape[0])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(used, shape[1]), "place": np.tile(np.arange(shape[1]), len(used)),
                                          "total": totals[used].ravel(), "n": np.repeat(counts[used], shape[1])})

    added = points.mapInArrow(sums, "cluster long, place long, total long, n long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in added.collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each row of ``vectors``.

    ``vectors`` has columns ``vec_id`` and ``vector``, whole numbers of one length.
    With fewer vectors than ``clusters`` there are as many centroids as vectors.
    Rows of the same id or the same vector are kept and count each.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, clusters)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    rotation = fit_rotation(vectors, centroids.shape[1])

    def project(batches):
        for batch in batches:
            leading, rest = rotation.project(_matrix(batch.column("vector")).reshape(len(batch), centroids.shape[1]))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * leading.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, leading.ravel()), pa.array(rest)],
                                             ["vec_id", "vector", "leading", "rest"])

    points = materialize(vectors.mapInArrow(project, "vec_id long, vector array<int>, leading array<double>, rest double"), "rotated-vectors")
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids, rotation)

    def assign(batches):
        for batch in batches:
            if len(batch):
                _, cluster, distance = _assigned(batch, centroids, rotation)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    assigned = materialize(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    report = spark.createDataFrame([(i, inertia[i], sum(inertia.values()), digests[i]) for i in inertia],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(report), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all sound vectors of ``embeddings``."""
    return cluster_vectors(whole_vectors(read_table(spark, tables_dir, "embeddings")))
