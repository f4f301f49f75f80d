"""Nearest neighbours through randomly rotated one-bit codes.

Vectors are taken relative to a common centre, scaled to length 1, rotated at
random and reduced to the signs of their components.  The sign code, with two
numbers per vector, gives an estimate of the inner product with any query and a
bound on its error.  A vector is compared exactly only if its lowest possible
distance is below the k-th highest possible one of the same batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import stored
from .vectors import as_arrays, first_per_query, query_blocks, valid

#: Widths of the error bound; an estimate lies outside about once in thousands.
BOUND_WIDTH = 3.0
#: The centre is the mean of at most about so many vectors; all vectors are coded.
CENTRE_SAMPLE = 10_000
_SEED = 41
_QUERIES_AT_ONCE = 256


def rotation(size: int) -> np.ndarray:
    """A random rotation; the same for each vector length."""
    return np.linalg.qr(np.random.default_rng((_SEED, size)).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance to the centre, and inner product of each vector with its code."""
    moved = vectors - centre
    length = np.linalg.norm(moved, axis=1)
    turned = (moved / np.maximum(length, 1e-300)[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Code all vectors: a stored table (id, vector, code, away, fit) and the centre for each vector length.

    Vectors that are null, zero or not finite throughout are left out.
    """
    rows = valid(vectors, id_col, vector_col, zero=False)
    centres = {}
    for size, count in map(tuple, rows.groupBy(F.size("vector")).count().collect()):
        share = max(1, count // CENTRE_SAMPLE)
        some = rows.where((F.size("vector") == size) & (F.pmod(F.xxhash64("id"), F.lit(share)) == 0)).toArrow()
        centres[size] = as_arrays(some)[1].mean(axis=0) if some.num_rows else np.zeros(size)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                code, away, fit = encode(as_arrays(own)[1], centres[size])
                yield pa.RecordBatch.from_arrays(
                    [own["id"], own["vector"], pa.array([c.tobytes() for c in code]), pa.array(away), pa.array(fit)],
                    ["id", "vector", "code", "away", "fit"])

    coded = rows.mapInArrow(over_batches, "id bigint, vector array<double>, code binary, away double, fit double")
    return stored(coded, "vector-codes"), centres


def nearest(vectors: DataFrame, is_query: Column, k: int = 10,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the smallest Euclidean distance to each query.

    `is_query` is a condition on the column `id`.  Returns query_id, rank (from
    1), the id and score (the distance); equal distances are ranked by smaller
    id.  A query is never its own neighbour, and only vectors of its own length
    are compared with it.
    """
    coded, centres = index(vectors, id_col, vector_col)
    spark, found = vectors.sparkSession, None
    for ids, queries in query_blocks(coded.select("id", "vector"), is_query):
        shared = spark.sparkContext.broadcast((ids, queries, centres[queries.shape[1]]))
        some = coded.where(F.size("vector") == queries.shape[1]).mapInArrow(
            _search(shared, k), "query_id bigint, id bigint, score double")
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = spark.createDataFrame([], "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search(shared, k: int):
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, centre = shared.value
        size = queries.shape[1]
        moved = queries - centre
        far = np.linalg.norm(moved, axis=1)
        turned = ((moved / np.maximum(far, 1e-300)[:, None]) @ rotation(size)).astype(np.float32)
        for batch in batches:
            ids, vectors = as_arrays(batch)
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
            away, fit = batch["away"].to_numpy(), np.maximum(batch["fit"].to_numpy(), 1e-9)
            error = BOUND_WIDTH * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(size - 1, 1))
            for a in range(0, len(query_ids), _QUERIES_AT_ONCE):
                own = slice(a, a + _QUERIES_AT_ONCE)
                inner = (turned[own] @ signs.T) / fit
                scale = 2 * far[own, None] * away
                middle = far[own, None] ** 2 + away**2 - scale * inner
                highest = middle + scale * error
                highest[query_ids[own, None] == ids] = np.inf
                limit = np.partition(highest, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(highest), np.inf)
                q, v = np.nonzero((middle - scale * error <= limit[:, None]) & (query_ids[own, None] != ids))
                score = np.concatenate([np.sqrt(((queries[own][q[i:i + 65_536]] - vectors[v[i:i + 65_536]]) ** 2).sum(axis=1))
                                        for i in range(0, len(q), 65_536)] or [np.zeros(0)])
                best = first_per_query(q, score, ids[v], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[own][q[best]]), pa.array(ids[v[best]]), pa.array(score[best])],
                    ["query_id", "id", "score"])

    return over_batches
