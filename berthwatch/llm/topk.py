"""Exact top-k by inner product of integer vectors, by histogram selection.

Every vector is scored against every query in each pass, and only counts leave
the tasks: how many scores fall into each bin of a range.  The sums tell in
which bin a query's k-th highest score lies; that bin is the next range, until
it holds a single value.  A last pass returns the scores above it and, of those
equal to it, the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import stored
from .vectors import as_arrays, first_per_query, query_blocks, valid

SCALE = 1024
BINS = 256
_QUERIES_AT_ONCE = 256


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Each component x counts as floor(1024 * x).  `is_query` is a condition on
    the column `id`.  Returns query_id, rank (from 1), the id and score; equal
    scores are ranked by smaller id.  Null vectors and vectors with null or
    non-finite components take no part, and only vectors of the query's length
    are compared with it.  Raises ValueError if a product may exceed 64 bits.
    """
    rows = valid(vectors, id_col, vector_col, zero=True)
    rows = stored(rows.select("id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")).alias("vector")),
                  "whole-vectors")
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0.0
    spark, found = vectors.sparkSession, None
    for ids, queries in query_blocks(rows, is_query):
        own = rows.where(F.size("vector") == queries.shape[1])
        shared = spark.sparkContext.broadcast((ids, queries, largest, _kth(own, ids, queries, largest, k)))
        some = own.mapInArrow(_above(shared, k), "query_id bigint, id bigint, score bigint")
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = spark.createDataFrame([], "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _kth(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, largest: float, k: int) -> np.ndarray:
    """The k-th highest score of each query, or a score below all if there are fewer."""
    reach = np.abs(queries).sum(axis=1) * largest
    if reach.max() >= 2**61:
        raise ValueError("inner products of these vectors may exceed 64 bits")
    low = -reach.astype(np.int64) - 1
    high = reach.astype(np.int64) + 1
    above = np.zeros(len(ids), np.int64)
    while (high > low).any():
        width = np.maximum(-(-(high - low + 1) // BINS), 1)
        shared = rows.sparkSession.sparkContext.broadcast((ids, queries, largest, low, high, width))
        counts = np.zeros((len(ids), BINS), np.int64)
        sums = rows.mapInArrow(_histograms(shared, k), "query int, bin int, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        table = sums.toArrow()
        counts[table["query"].to_numpy(), table["bin"].to_numpy()] = table["n"].to_numpy()
        shared.unpersist()
        reached = above[:, None] + np.cumsum(counts[:, ::-1], axis=1) >= k
        at = np.where(reached.any(axis=1), BINS - 1 - reached.argmax(axis=1), 0)
        above += np.where(np.arange(BINS) > at[:, None], counts, 0).sum(axis=1)
        low = low + at * width
        high = np.where(reached.any(axis=1), np.minimum(low + width - 1, high), low)
    return low


def _scores(queries: np.ndarray, vectors: np.ndarray, largest: float) -> np.ndarray:
    """Exact products; doubles hold whole numbers up to 2**53."""
    if np.abs(queries).sum(axis=1).max() * largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _histograms(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, largest, low, high, width = shared.value
        counts = np.zeros(len(query_ids) * BINS, np.int64)
        for batch in batches:
            ids, vectors = as_arrays(batch)
            for a in range(0, len(query_ids), _QUERIES_AT_ONCE):
                own = slice(a, a + _QUERIES_AT_ONCE)
                scores = _scores(queries[own], vectors, largest)
                inside = (scores >= low[own, None]) & (scores <= high[own, None]) & (query_ids[own, None] != ids)
                q, v = np.nonzero(inside)
                at = (scores[q, v] - low[own][q]) // width[own][q]
                counts += np.bincount((q + a) * BINS + at, minlength=len(counts))
        counts = counts.reshape(-1, BINS)
        # A bin below this task's own k-th score cannot hold the k-th of all.
        before = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        q, at = np.nonzero((counts > 0) & (before < k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(q.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(counts[q, at])], ["query", "bin", "n"])

    return over_batches


def _above(shared, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, largest, kth = shared.value
        for batch in batches:
            ids, vectors = as_arrays(batch)
            for a in range(0, len(query_ids), _QUERIES_AT_ONCE):
                own = slice(a, a + _QUERIES_AT_ONCE)
                scores = _scores(queries[own], vectors, largest)
                q, v = np.nonzero((scores >= kth[own, None]) & (query_ids[own, None] != ids))
                best = first_per_query(q, -scores[q, v], ids[v], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[own][q[best]]), pa.array(ids[v[best]]), pa.array(scores[q, v][best])],
                    ["query_id", "id", "score"])

    return over_batches
