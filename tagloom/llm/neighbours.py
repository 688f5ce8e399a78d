"""Nearest neighbours of embedding vectors, found in learned partitions.

A sample of the vectors is joined to a graph of near neighbours, and the graph is cut into parts of equal
size with few edges between them. A small classifier learns which part a vector and its neighbours lie in. It then
gives every row a part, and every query several: the most probable ones, as many as it takes for held-out
vectors of the sample to meet nearly all of their neighbours. Within these parts, distances are exact.

Every row is indexed. Only the graph and the classifier are fitted on a sample of at most ``SAMPLE_ROWS`` rows. Parts
are cut into blocks of bounded size, so a part with many rows, or many copies of one vector,
is searched by many tasks; each gives its best rows, and these are merged for each query.

Vectors that are null, zero or hold null or non-finite components take no part, and neither do rows without an id and
vectors of another length than most. Rows with the same id count as one neighbour at the least distance.
Ties go to the smaller id. Fewer candidates than asked for give shorter lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.vectors import matrix, usable
from tagloom.sources.tables import read_table

SAMPLE_ROWS = 8192
ROWS_PER_PART = 512  # of the sample
GRAPH_DEGREE = 10
HELD_OUT = 8  # one in so many rows of the sample sets how many parts are searched
TARGET_RECALL = 0.97
BLOCK_ROWS = 1 << 16
QUERY_ROWS = 1 << 15


def closest(queries: np.ndarray, points: np.ndarray, k: int, is_same: bool = False) -> np.ndarray:
    """The ``k`` nearest points of each query, in any order; with ``is_same`` a point is no neighbour of itself."""
    found = []
    lengths = (points * points).sum(axis=1)
    for start in range(0, len(queries), 1024):
        distance = lengths - 2 * queries[start : start + 1024] @ points.T
        if is_same:
            distance[np.arange(len(distance)), np.arange(start, start + len(distance))] = np.inf
        found.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, n_parts: int, passes: int = 6) -> np.ndarray:
    """Cut a graph of neighbours into parts of about equal size with few edges between them.

    Vertices are dealt one after another to the part that holds most of their neighbours, less the fuller it is. In
    later passes each vertex is dealt anew, now that all of its neighbours have a part.
    """
    n = len(graph)
    ends = np.stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()])
    both = np.concatenate([ends, ends[::-1]], axis=1)
    both = both[:, np.argsort(both[0], kind="stable")]
    adjacent = np.split(both[1], np.searchsorted(both[0], np.arange(1, n)))
    part, size = np.full(n, -1), np.zeros(n_parts)
    room = 1.05 * n / n_parts
    order, seen = [], np.zeros(n, bool)
    for root in range(n):
        reached = [] if seen[root] else [root]
        seen[root] = True
        while reached:
            order += reached
            around = np.unique(np.concatenate([adjacent[v] for v in reached]))
            reached = around[~seen[around]].tolist()
            seen[reached] = True
    for _ in range(passes):
        for vertex in order:
            size[part[vertex]] -= part[vertex] >= 0
            near = part[adjacent[vertex]]
            score = (np.bincount(near[near >= 0], minlength=n_parts) + 1e-3) * (1 - size / room)
            part[vertex] = score.argmax()
            size[part[vertex]] += 1
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier that tells how likely a vector and its neighbours lie in each part."""

    weights: np.ndarray
    scale: float
    n_searched: int = 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        return np.argsort(-self.inputs(vectors, self.scale) @ self.weights, axis=1, kind="stable")

    @staticmethod
    def inputs(vectors: np.ndarray, scale: float) -> np.ndarray:
        return np.hstack([vectors / scale, np.ones((len(vectors), 1))])


def fitted_router(vectors: np.ndarray, n_parts: int, epochs: int = 30, seed: int = 0) -> Router:
    """Train a router on vectors: logistic regression on the parts of each one and its neighbours."""
    rng = np.random.default_rng(seed)
    graph = closest(vectors, vectors, min(GRAPH_DEGREE, len(vectors) - 1), is_same=True)
    part = balanced_parts(graph, n_parts)
    near = part[np.hstack([np.arange(len(vectors))[:, None], graph])]
    target = (near[:, :, None] == np.arange(n_parts)).mean(axis=1)
    scale = float(np.abs(vectors).max())
    scale *= float(np.std(vectors / scale)) or 1.0
    inputs = Router.inputs(vectors, scale)
    weights = np.zeros((inputs.shape[1], n_parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), -(-len(vectors) // 256)):
            step += 1
            scores = inputs[rows] @ weights
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True) - target[rows]
            gradient = inputs[rows].T @ error / len(rows) + 1e-4 * weights
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Router(weights, scale)


def trained(sample: np.ndarray) -> Router:
    """A router that searches as many parts as held-out vectors need to meet their neighbours in the sample."""
    n_parts = len(sample) // ROWS_PER_PART
    if n_parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1.0)
    held, rest = sample[::HELD_OUT], np.delete(sample, np.s_[::HELD_OUT], axis=0)
    router = fitted_router(rest, n_parts)
    homes = router.ranked(rest)[:, 0][closest(held, rest, GRAPH_DEGREE)]
    place = (router.ranked(held)[:, None, :] == homes[:, :, None]).argmax(axis=2)
    met = np.cumsum(np.bincount(place.ravel(), minlength=n_parts)) / place.size
    return Router(router.weights, router.scale, int(np.searchsorted(met, TARGET_RECALL)) + 1)


def with_parts(vectors: DataFrame, router: Router, several: bool) -> DataFrame:
    """``id, embedding, part``: one row for each vector and its part, or for each of the ``several`` parts to search."""
    count = min(router.n_searched, router.weights.shape[1]) if several else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.ranked(matrix(batch.column("embedding")))[:, :count]
                rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), count)))
                yield rows.append_column("part", pa.array(parts.ravel(), pa.int32()))

    return vectors.mapInArrow(run, "id long, embedding array<double>, part int")


def nearest_in_block(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The ``k`` nearest rows of each query in one block, by exact distances of the vectors."""
    ids, points = rows["id"].to_numpy(), matrix(rows["embedding"].combine_chunks())
    lengths = (points * points).sum(axis=1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    vectors = matrix(queries["embedding"].combine_chunks())
    for start in range(0, len(vectors), 64):
        some = vectors[start : start + 64]
        rough = lengths - 2 * some @ points.T
        for own, vector, distance in zip(queries["id"].to_numpy()[start:], some, rough):
            others = np.flatnonzero(ids != own)
            if not len(others):
                continue
            # The rough distances tell the order but for rounding, so all within its reach are looked at. Rows with the same id
            # count once, which is why the k-th distinct one sets the limit.
            near = others[np.argsort(distance[others], kind="stable")] if len(others) <= 4 * k else others[
                np.argpartition(distance[others], 4 * k - 1)[: 4 * k]
            ]
            _, firsts = np.unique(ids[near], return_index=True)
            if len(firsts) < k:
                near = others
            else:
                limit = np.partition(distance[near][firsts], k - 1)[k - 1]
                near = others[distance[others] <= limit + 1e-9 * (lengths.max() + vector @ vector)]
            exact = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
            order = np.lexsort([ids[near], exact])
            _, firsts = np.unique(ids[near][order], return_index=True)
            best = order[np.sort(firsts)][:k]
            found.append((np.full(len(best), own), ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in (np.int64, np.int64, float)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def neighbours(embeddings: DataFrame, is_query: Column, k: int = 10, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, by Euclidean distance."""
    whole = F.col("embedding").cast("array<double>").alias("embedding")
    fit = embeddings.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = fit.select(F.col("vec_id").cast("long").alias("id"), whole, is_query.alias("is_query"))
    sample = rows.orderBy(F.xxhash64("id"), "embedding").limit(sample_rows).select("embedding").toArrow()
    vectors = sample.column("embedding").combine_chunks()
    lengths, counts = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False), return_counts=True)
    if not len(lengths):
        return rows.where("false").selectExpr("id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score")
    length = int(lengths[counts.argmax()])
    rows = rows.where(F.size("embedding") == length)
    router = trained(matrix(vectors.filter(pa.array(vectors.value_lengths().to_numpy(zero_copy_only=False) == length))))

    indexed = with_parts(rows.select("id", "embedding"), router, several=False)
    asked = with_parts(rows.where("is_query").select("id", "embedding"), router, several=True)
    sizes = dict(indexed.groupBy("part").count().collect())
    queries = dict(asked.groupBy("part").count().collect())

    def pieces(counts: dict[int, int], most: int) -> Column:
        """Into how many pieces of at most about ``most`` rows each part is cut."""
        per_part = [-(-counts.get(part, 0) // most) or 1 for part in range(router.weights.shape[1])]
        return F.element_at(F.array(*map(F.lit, per_part)), F.col("part") + 1)

    # Every block of a part's rows meets every group of its queries.
    blocks, groups = pieces(sizes, BLOCK_ROWS), pieces(queries, QUERY_ROWS)
    own, every = lambda n: F.pmod(F.xxhash64("id"), n).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = asked.withColumn("group", own(groups)).withColumn("block", every(blocks))
    right = indexed.withColumn("block", own(blocks)).withColumn("group", every(groups))
    keys = ["part", "block", "group"]
    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda q, r: nearest_in_block(k, q, r), "query_id long, vec_id long, score double")
    )
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of one in a hundred vectors of ``embeddings``, searched among all."""
    return neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
