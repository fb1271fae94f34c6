"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and the distance to it, and the index is
sorted by that key. A run of neighbouring keys is an annulus around its pivot. By the
triangle inequality, the distance of a query to the pivot bounds its distance to all
vectors of the annulus, and with their norms the score they can reach. A query takes
its annuli from the most promising one on and stops when the bound falls below the
k-th score that it has already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.ranking import top_k_per_group
from reviewlake.session import materialize

SAMPLE = 4096  # vectors from which the pivots are made and the first bounds are taken
PIVOTS = 64
ANNULUS = 1024  # vectors at most
QUERY_BLOCK = 4096  # queries, about, that are sent to all tasks at once


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, width)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T, 0))


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Centres of the sample after a few steps of k-means."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(PIVOTS, len(pivots))).astype(int)]
    for _ in range(5):
        nearest = _distances(sample, pivots).argmin(1)
        pivots = np.array([sample[nearest == i].mean(0) if (nearest == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class _Search:
    """The k best of each query over the annuli that are put in."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.queries, self.k, self.floor = ids, queries, k, floor
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo("i8").max)

    def add(self, chosen: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the chosen queries against vectors with ascending ids."""
        scores = self.queries[chosen] @ vectors.T
        scores[self.ids[chosen][:, None] == ids] = -np.inf
        if len(ids) > self.k:  # all above the k-th score, and as many of its ties as there is room for
            kth = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
            tie = scores == kth
            above = scores > kth
            keep = above | (tie & (tie.cumsum(1) <= self.k - above.sum(1)[:, None]))
            at = np.nonzero(keep)[1].reshape(len(chosen), self.k)
            scores, ids = np.take_along_axis(scores, at, 1), ids[at]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        self.scores[chosen], self.found[chosen] = _best(
            np.hstack([self.scores[chosen], scores]), np.hstack([self.found[chosen], ids]), self.k)
        self.floor[chosen] = np.maximum(self.floor[chosen], self.scores[chosen, -1])


def build_index(vectors: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """`vectors` (`vec_id`, `vector`) with `pivot` and `distance`, sorted by them over all files."""
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _distances(_matrix(batch["vector"], width), pivots)
            nearest = distances.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest.astype("i4")), pa.array(distances.min(1) if len(nearest) else np.zeros(0)),
                 batch["vec_id"], batch["vector"]], names=["pivot", "distance", "vec_id", "vector"])

    keyed = vectors.mapInArrow(key, "pivot int, distance double, vec_id long, vector array<long>")
    order = ["pivot", "distance", "vec_id"]
    return materialize(keyed.repartitionByRange(*order).sortWithinPartitions(*order), "vector-index")


def _search(index: DataFrame, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, pivots: np.ndarray,
            k: int) -> DataFrame:
    """The k best of each query in every task's part of the index."""
    sent = index.sparkSession.sparkContext.broadcast((ids, queries, floor, _distances(queries, pivots)))
    width = queries.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, floor, to_pivot = sent.value
        search, norms = _Search(ids, queries, k, floor.copy()), (queries ** 2).sum(1)
        for batch in batches:
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            own, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"], width)
            cuts = [0, *(np.flatnonzero(np.diff(pivot)) + 1), len(pivot)]
            annuli, bounds = [], []
            for a, b in ((at, min(at + ANNULUS, end)) for start, end in zip(cuts, cuts[1:], strict=False)
                         for at in range(start, end, ANNULUS)):
                to = to_pivot[:, pivot[a]]
                gap = np.maximum(0, np.maximum(to - distance[b - 1], distance[a] - to) - 1e-6)
                bounds.append((norms + (vectors[a:b] ** 2).sum(1).max() - gap ** 2) / 2 + 1e-3)
                annuli.append((a, b))
            for i in np.argsort([-bound.mean() for bound in bounds]):
                chosen = np.flatnonzero(bounds[i] >= search.floor)
                if len(chosen):
                    a, b = annuli[i]
                    by_id = a + np.argsort(own[a:b])
                    search.add(chosen, own[by_id], vectors[by_id])
        row, column = np.nonzero(np.isfinite(search.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(search.found[row, column]), pa.array(search.scores[row, column].astype("i8"))],
            names=["query_id", "vec_id", "score"])

    return index.mapInArrow(search, "query_id long, vec_id long, score long")


def top_k_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The `k` vectors with the highest inner product with each query, ties to the smaller id.

    `vectors` has `vec_id` and `vector` (integers). Returns `query_id`, `rank` (from 1),
    `vec_id` and `score`; fewer than k rows where there are fewer other vectors. Rows
    that repeat an id count once, with their smallest vector; rows without an id or a
    vector take no part. Shorter vectors count as ending in zeros. Queries are sent to
    the tasks in blocks of bounded size. Scores are exact up to 2**53.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy(F.col("vec_id").cast("long")).agg(
        F.min(F.col("vector").cast("array<long>")).alias("vector"))
    vectors = materialize(vectors, "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    sample = sample.sort_by("vec_id")
    sample_ids, sample_vectors = sample["vec_id"].to_numpy(), _matrix(sample["vector"], width)
    pivots = _pivots(sample_vectors)
    index = build_index(vectors, pivots, width)

    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids, block_vectors = own["vec_id"].to_numpy(), _matrix(own["vector"], width)
        # Scores within the sample are real ones, so the k-th of them is a first bound.
        first = _Search(ids, block_vectors, k, np.full(len(ids), -np.inf))
        if len(ids):
            first.add(np.arange(len(ids)), sample_ids, sample_vectors)
        part = materialize(_search(index, ids, block_vectors, first.floor, pivots, k), "nearest")
        found = part if found is None else found.unionByName(part)
    return top_k_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k).select(
        "query_id", "rank", "vec_id", "score")
