import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventflow.llm import neighbours as N


def brute_force(rows, queries, k=5):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i in np.flatnonzero(np.isin(ids, queries)):
        near = np.round(x @ x[i], 12)
        order = [j for j in np.lexsort((ids, -near)) if ids[j] != ids[i]]
        out[int(ids[i])] = [(int(ids[j]), near[j]) for j in order[:k]]
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(5000, 32)).astype(np.float32))]
    rows += [(6000 + i, rows[50][1]) for i in range(300)]  # copies of one vector
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    queries = [i for i, _ in rows if i % 50 == 0]
    got = {}
    for r in N.nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, queries)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert np.mean(hits) / 5 >= 0.9
    assert [i for i, _ in got[50]] == [6000, 6001, 6002, 6003, 6004]
    for q in want:
        score = dict(want[q])
        assert all(abs(s - score[i]) < 1e-9 for i, s in got[q] if i in score)


def recall(spark, vectors, every):
    """Share of the true five nearest that are found for every so-many-th vector."""
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors.astype(np.float32))}))
    got = {}
    for r in N.nearest(df, F.col("vec_id") % every == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    x = vectors.astype(np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = []
    for q in range(0, len(x), every):
        apart = ((x - x[q]) ** 2).sum(axis=1)
        apart[q] = np.inf
        hits.append(len(got[q] & set(np.argpartition(apart, 5)[:5].tolist())))
    return np.mean(hits) / 5


def test_nearest_among_many_near_copies(spark):
    rng = np.random.default_rng(5)
    groups = np.repeat(rng.normal(size=(4, 64)), 1000, axis=0)
    assert recall(spark, groups + rng.normal(scale=0.01, size=groups.shape), 40) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (50, None), (1, [0.0, 0.0]), (2, [nan, 1.0]), (3, [1.0, None]), (4, [inf, 0.0]), (5, [1.0, 1.0]),
            (5, [1.0, 1.0]), (7, [2.0, 0.0]), (100, [1.0]), (None, [1.0, 2.0]), (8, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [(r.query_id, r.rank, r.vec_id) for r in N.nearest(df, F.col("vec_id") % 50 == 0).collect()]
    assert sorted(got) == [(0, 1, 7), (0, 2, 5)]
    assert N.nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
