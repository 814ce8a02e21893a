"""Centroid clustering of integer vectors with scalar lookup tables.

Components are whole numbers, so a component takes few different values. For each
dimension the squared differences between the values that occur and all centroids are
tabulated once; the distances of all vectors are then sums of table rows. The vectors
are read anew for each round, and only sums for each centroid leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samebytes.session import materialize

ROWS = 4096  # vectors compared at a time
DIGIT = 1 << 40  # sums leave the tasks as digits to this base, so they stay exact at any size
LONGEST = 2**63 - 1


def whole_vectors(vectors: DataFrame, width: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the vectors with exactly ``width`` components, none null or non-finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(vector).isNotNull() & (F.size(vector) == width) & ~bad)
            .select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")))


def quantized(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of doubles, as Python integers where squares could leave 64 bits."""
    scaled = np.floor(values * scale)
    if not len(scaled) or np.abs(scaled).max() < 2**27:
        return scaled.astype(np.int64)
    exact = np.array([int(x) if np.isfinite(x) else int(v) * scale for x, v in zip(scaled.ravel(), values.ravel(), strict=True)], object)
    return exact.reshape(values.shape)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of ``values`` (the first of equals), and its squared distance."""
    kind = np.int64
    if object in (values.dtype, centroids.dtype) or values.shape[1] > 128:
        kind = object
    total = np.zeros((len(values), len(centroids)), kind)
    for column, of_centroids in zip(values.T, centroids.T, strict=True):
        occurring, at = np.unique(column, return_inverse=True)
        table = (occurring.astype(kind)[:, None] - of_centroids.astype(kind)) ** 2
        total += table[at]
    best = total.argmin(1)
    return best, total[np.arange(len(values)), best]


def _matrices(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and quantized vectors, up to ``ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            values = part.column(1).flatten().to_numpy(zero_copy_only=False)
            yield part.column(0), quantized(values.reshape(part.num_rows, -1), scale)


def _digits(number: int) -> Iterator[int]:
    sign, number = (-1, -number) if number < 0 else (1, number)
    while number:
        yield sign * (number % DIGIT)
        number //= DIGIT


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The centroids after one round: the floor of each component's mean, exactly."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = shared.value
        counts, sums = np.zeros(len(current), object), np.zeros(current.shape, object)
        for _, values in _matrices(batches, scale):
            best, _ = nearest(values, current)
            for cluster in np.unique(best):
                own = values[best == cluster]
                counts[cluster] += len(own)
                sums[cluster] += own.sum(0)
        cells = [(c, d, place, digit) for c in np.flatnonzero(counts) for d, number in enumerate((counts[c], *sums[c]))
                 for place, digit in enumerate(_digits(int(number)))]
        columns = list(zip(*cells, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["cluster", "part", "place", "digit"])

    cells = (vectors.mapInArrow(add_up, "cluster long, part long, place long, digit long")
             .groupBy("cluster", "part", "place").agg(F.sum("digit").alias("digit")).collect())
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cell in cells:
        totals[cell.cluster, cell.part] += cell.digit * DIGIT**cell.place
    moved = [[s // n for s in sums] if n else old.tolist() for (n, *sums), old in zip(totals, centroids, strict=True)]
    return _compact(moved, centroids.shape[1])


def _compact(rows: list[list[int]], width: int) -> np.ndarray:
    exact = np.array(rows, object).reshape(len(rows), width)
    return exact if exact.size and max(map(abs, exact.ravel())) >= 2**27 else exact.astype(np.int64)


def clustered(vectors: DataFrame, width: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, salt: str = "1",
              vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256, centroid) for every vector.

    Each component x counts as floor(scale * x). The first centroids are the ``clusters`` vectors
    with the smallest SHA-256 of "salt:vec_id", so a run can be repeated. A round assigns every vector
    to its nearest centroid (squared distance, ties to the smaller number) and moves each centroid
    to the floor of its vectors' mean; a centroid without vectors stays. After the last round all
    vectors are assigned once more. The inertias are the sums of distances over the cluster and over
    all; centroid_sha256 is taken of the centroid's components, joined by commas.

    Vectors that are null, of another width or hold a null or non-finite component are left out. Rows
    that share an id count one by one; a row without id is clustered but never a first
    centroid. With fewer vectors than ``clusters`` there are as many clusters as vectors. Distances and
    sums beyond a long are returned as the largest long, centroids as decimals of any size.
    """
    kept = whole_vectors(vectors, width, vec_id, vector)
    first = (kept.where("vec_id is not null").withColumn("key", F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256))
             .orderBy("key", "vector").limit(clusters).select("vector").collect())
    centroids = quantized(np.array([r.vector for r in first], float).reshape(len(first), width), scale)
    if len(first):
        for _ in range(rounds):
            centroids = _moved(kept, centroids, scale)
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _matrices(batches, scale):
            if len(shared.value):
                best, distance = nearest(values, shared.value)
                yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.int32()), pa.array([min(int(x), LONGEST) for x in distance], pa.int64())],
                                                 names=["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    assigned = materialize(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    whole = sum(int(r.total) for r in sums)
    described = [(r.cluster, min(int(r.total), LONGEST), min(whole, LONGEST), hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest(),
                  [str(x) for x in centroids[r.cluster]]) for r in sums]
    of_clusters = vectors.sparkSession.createDataFrame(
        described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string, centroid array<string>")
    return assigned.join(F.broadcast(of_clusters), "cluster").select("vec_id", "cluster", "distance", *of_clusters.columns[1:])
