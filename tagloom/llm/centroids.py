"""Clusters of embedding vectors around centroids, by exact integer distances.

Components are turned into integers (256 times their value, rounded down), so that sums and distances are exact and
the result is the same however the rows are spread. The first centroids are vectors chosen by a hash of their id.

Most distances are never computed. The table of vectors is stored once with each vector's distance to a few pivots. The
difference between a vector's and a centroid's distance to the same pivot is a lower bound of the
distance between the two. In each round a task first takes the centroid with the lowest bound, and
then computes the distance only to centroids whose bound doesn't exceed the best one found.

What is brought together in a round is one row of sums per task and centroid; they are added up on the cluster.

Vectors take part if they have the given number of components, none null, infinite or NaN. Components of
2^19 or more are left out too, as no 64-bit integer holds their squared distances. Repeated rows
count each time. Fewer vectors than centroids give fewer clusters, and an empty table an empty result.
Vectors without an id are clustered, but start no centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.vectors import matrix, usable
from tagloom.session import new_work_dir
from tagloom.sources.tables import read_table

SCALE = 256
LIMIT = 2.0**19
N_PIVOTS = 8


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


def chosen_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other: each has the greatest sum of distances to those before it."""
    chosen, total = [0], np.zeros(len(points))
    while len(chosen) < min(count, len(points)):
        total += np.sqrt(squared_distances(points, points[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return points[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(np.float64))


def nearest(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroids_to_pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the first of equally near ones), its squared distance, and how many were computed."""
    bound = np.zeros((len(vectors), len(centroids)))
    for mine, theirs in zip(to_pivots.T, centroids_to_pivots.T):
        # The distances are rounded roots, so their difference is taken a little lower.
        rounding = 1e-12 * (mine[:, None] + theirs)
        np.maximum(bound, np.abs(mine[:, None] - theirs) - rounding, out=bound)
    cluster = bound.argmin(axis=1)
    first = cluster.copy()
    best = squared_distances(vectors, centroids[cluster])
    computed = len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] ** 2 * (1 - 1e-12) <= best) & (first != number))
        distance = squared_distances(vectors[rows], centroid)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
        computed += len(rows)
    return cluster, best, computed


def stored_with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors as integers with their distances to the pivots, written once to the shared work folder."""
    spark = vectors.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = integers(batch.column("embedding"))
            arrays = [batch.column("vec_id"), as_lists(whole), as_lists(pivot_distances(whole, pivots))]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "vector", "to_pivots"])

    path = new_work_dir(spark, "pivot-table")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    table = vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {id_type}, vector array<bigint>, to_pivots array<double>")
    table.write.parquet(path)
    return spark.read.parquet(path)


def integers(embeddings: pa.Array) -> np.ndarray:
    return np.floor(SCALE * matrix(embeddings)).astype(np.int64)


def as_lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """Each stored vector's cluster and squared distance."""
    theirs = pivot_distances(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = matrix(batch.column("vector")).astype(np.int64)
                cluster, distance, _ = nearest(whole, matrix(batch.column("to_pivots")), centroids, theirs)
                arrays = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "cluster", "distance"])

    id_type = table.schema["vec_id"].dataType.simpleString()
    return table.mapInArrow(run, f"vec_id {id_type}, cluster int, distance bigint")


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after a round: the mean of each one's vectors, rounded down; those without vectors stay."""
    theirs, (count, length) = pivot_distances(centroids, pivots), centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, length), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            if batch.num_rows:
                whole = matrix(batch.column("vector")).astype(np.int64)
                cluster, _, _ = nearest(whole, matrix(batch.column("to_pivots")), centroids, theirs)
                np.add.at(sums, cluster, whole)
                sizes += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(sizes)
        arrays = [pa.array(used, pa.int32()), pa.array(sizes[used]), as_lists(sums[used])]
        yield pa.RecordBatch.from_arrays(arrays, ["cluster", "size", "sums"])

    partial = table.mapInArrow(run, "cluster int, size bigint, sums array<bigint>")
    totals = partial.groupBy("cluster").agg(F.sum("size"), *[F.sum(F.col("sums")[i]) for i in range(length)])
    after = centroids.copy()
    for number, size, *sums in totals.collect():
        after[number] = [s // size for s in sums]
    return after


def clustered(
    embeddings: DataFrame, n_clusters: int = 40, rounds: int = 5, length: int = 64, seed: str = "2:", n_pivots: int = N_PIVOTS
) -> DataFrame:
    """Each usable vector's ``cluster``, squared ``distance``, the sums of these over the cluster and over all, and a hash of the centroid."""
    spark = embeddings.sparkSession
    kept = embeddings.where((F.size("embedding") == length) & usable("embedding", LIMIT))
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(order, "embedding").limit(n_clusters).select("embedding").toArrow()
    centroids = integers(first.column("embedding").combine_chunks())
    columns = "cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        nothing = kept.select("vec_id").where("false")
        return nothing.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (f.split() for f in f"cluster int, distance long, {columns}".split(", "))])
    pivots = chosen_pivots(centroids, n_pivots)
    table = stored_with_pivots(kept, pivots)
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)
    result = assigned(table, centroids, pivots).checkpoint()
    inertia = dict(result.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame([(c, i, total, digests[c]) for c, i in inertia.items()], f"cluster int, {columns}")
    return result.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors of ``embeddings`` with their cluster among 40."""
    return clustered(read_table(spark, tables_dir, "embeddings"))
