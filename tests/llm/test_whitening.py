"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from jamlens.llm.whitening import leading_eigenvectors, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, component int"


@pytest.mark.parametrize("size", [1, 2, 5, 40, 120])
def test_eigenvectors_reach_double_precision(size):
    data = np.random.default_rng(size).standard_normal((500, size))
    matrix = data.T @ data
    values, vectors = leading_eigenvectors(lambda v: matrix @ v, size, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * want[0]


def test_equal_eigenvalues_give_orthogonal_vectors():
    matrix = np.diag([3.0, 3.0, 3.0, 2.0, 2.0, 1.0, 0.0, 0.0])
    values, vectors = leading_eigenvectors(lambda v: matrix @ v, 8, 4)
    assert np.allclose(values, [3, 3, 3, 2]) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((300, 12)) * np.arange(1, 13)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    rows += [(900, data[0].tolist(), 0), (None, data[1].tolist(), 0)]  # repeated vectors are fitted once
    rows += [(901, None, 0), (902, [], 0), (903, [None] * 12, 0), (904, [float("nan")] * 12, 0), (905, [1.0], 0)]
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(got) == 302 * 4 and got.vec_id.isna().sum() == 4
    x = np.floor(256 * data).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = got[got.vec_id < 300].sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert found.deviation[found.component == 1].tolist() == ((300 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(found.explained.iloc[:4], values[::-1][:4] / values.sum())
    assert set(got.n) == {300} and got.identity_error.max() < 1e-10


def test_tables_without_variance(spark):
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, None, 0)], SCHEMA)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).count() == 0
    line = whitened_vectors(spark.createDataFrame([(i, [float(i), 0.0], 0) for i in range(3)], SCHEMA)).collect()
    assert [r["component"] for r in line] == [1, 1, 1]
