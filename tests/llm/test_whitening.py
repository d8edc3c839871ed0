import numpy as np

from eventflow.llm.vectors import fixed_point
from eventflow.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>"


def whitened(spark, rows, count=32):
    table = spark.createDataFrame([(i, None if v is None else [None if c is None else int(c) for c in v]) for i, v in rows], SCHEMA)
    return whiten(table, count).toPandas().sort_values(["vec_id", "component"])


def test_components_equal_a_dense_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int) + 1_000_000
    got = whitened(spark, list(enumerate(x)), 4)
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - x.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    have = got["whitened"].to_numpy().reshape(300, 4)
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got["explained"].to_numpy()[:4], values[:4] / values.sum())
    assert got["identity_error"].max() < 1e-10
    deviation = ((300 * x - x.sum(axis=0))**2).sum(axis=1)
    assert (got["deviation"].to_numpy().reshape(300, 4) == deviation[:, None]).all()


def test_equal_deviations_and_constant_dimensions(spark):
    corners = [(i, [a, b, 5, a + b]) for i, (a, b) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)] * 5)]
    got = whitened(spark, corners)
    assert got["component"].max() == 2 and got["identity_error"].max() < 1e-10
    square = whitened(spark, [(i, v[:2]) for i, v in corners])
    assert np.allclose(square["explained"], 0.5) and len(square) == 40


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 1]), (3, None), (4, []), (5, [1, None]), (6, [1, 2, 3]), (7, [9, 9])]
    got = whitened(spark, rows)
    assert sorted(got["vec_id"].unique()) == [1, 2, 7] and set(got["n"]) == {4} and len(got) == 8
    assert whitened(spark, []).empty and whitened(spark, [(1, [4, 4]), (2, [4, 4])]).empty


def test_fixed_point_marks_components_that_are_not_finite(spark):
    table = spark.createDataFrame([([0.5, -0.01, float("nan"), float("inf"), None],)], "v array<float>")
    assert table.select(fixed_point("v", 64)).first()[0] == [32, -1, None, None, None]
