"""Reading vectors for search: valid rows only, and queries in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Queries that are held at once, on the driver and on every executor.
QUERIES_PER_BLOCK = 16_384


def valid(vectors: DataFrame, id_col: str, vector_col: str, zero: bool) -> DataFrame:
    """Columns id and vector (doubles) of rows whose vector is whole.

    Left out are null ids, null or empty vectors, vectors with null, NaN or
    infinite components and, unless `zero`, vectors of zeros.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    return rows if zero else rows.where(F.exists("vector", lambda x: x != 0))


def query_blocks(rows: DataFrame, is_query: Column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, in blocks of about QUERIES_PER_BLOCK with vectors of one length."""
    queries = rows.where(is_query)
    for size, count in sorted(map(tuple, queries.groupBy(F.size("vector")).count().collect())):
        blocks = -(-count // QUERIES_PER_BLOCK)
        for block in range(blocks):
            part = queries.where((F.size("vector") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            if part.num_rows:
                yield as_arrays(part)


def as_arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a matrix of vectors that all have one length."""
    vectors = rows["vector"].combine_chunks() if isinstance(rows, pa.Table) else rows["vector"]
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    return rows["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(rows["id"]), -1)


def first_per_query(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k entries of each query with the smallest score, ties by smaller id."""
    order = np.lexsort((ids, score, query))
    own = query[order]
    place = np.arange(len(own)) - np.searchsorted(own, own)
    return order[place < k]
