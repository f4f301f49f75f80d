import numpy as np
import pytest
from pyspark.sql import functions as F

from berthwatch.llm import vectors as blocks
from berthwatch.llm.nearest import nearest
from berthwatch.llm.topk import highest_products

SCHEMA = "vec_id long, embedding array<float>, rank int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 24))
    made = [(i, (centres[i % 12] + 0.4 * rng.standard_normal(24)).astype(np.float32)) for i in range(1_500)]
    made += [(2_000 + i, made[7][1]) for i in range(300)]  # one very common vector
    return made


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(3_000, None), (3_001, []), (3_002, [None] * 24), (3_003, [float("nan")] * 24), (3_004, [float("inf")] * 24),
           (3_005, [0.0] * 24), (None, [1.0] * 24), (3_010, [1.0, 2.0]), (3_020, [2.0, 1.0])]
    return spark.createDataFrame([(i, v if v is None or isinstance(v, list) else v.tolist(), 0) for i, v in rows + odd], SCHEMA)


def brute(rows, score, k=10):
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows]).astype(float)
    out = {}
    for i, v in zip(ids, data):
        if i % 20 == 0:
            s = score(data, v)
            order = [j for j in np.lexsort((ids, s)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), s[j]) for j in order]
    return out


def collected(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("block", [16_384, 30])
def test_nearest_has_high_recall(monkeypatch, table, rows, block):
    monkeypatch.setattr(blocks, "QUERIES_PER_BLOCK", block)
    got = collected(nearest(table, F.col("id") % 20 == 0))
    want = brute(rows, lambda data, v: np.sqrt(((data - v) ** 2).sum(axis=1)))
    assert [v for v, _ in got.pop(3_020)] == [3_010]
    assert got.keys() == want.keys()
    hits = [len({v for v, _ in got[q]} & {v for v, _ in want[q]}) / 10 for q in want]
    assert np.mean(hits) > 0.98
    same = [q for q in want if [v for v, _ in got[q]] == [v for v, _ in want[q]]]
    assert len(same) > 60
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12) for q in same)


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_highest_products_are_exact(table, rows, scale):
    big = table.withColumn("embedding", F.transform("embedding", lambda x: (x * scale).cast("float")))
    whole = [(i, np.floor(1024 * (v * np.float32(scale)).astype(float)).astype(np.int64).astype(object)) for i, v in rows]
    whole.append((3_005, np.zeros(24, int).astype(object)))
    got = collected(highest_products(big, F.col("id") % 20 == 0))
    for i, v in whole:
        if i % 20 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(w, v))), int(j)) for j, w in whole if j != i)[:10]
            assert got[int(i)] == [(j, -s) for s, j in scores]
            if scale == 1.0 and i > 200:
                break
    assert collected(highest_products(big.limit(0), F.col("id") % 20 == 0)) == {}
