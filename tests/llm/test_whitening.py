"""Whitened components against numpy's covariance of the same whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>").selectExpr("*", "1 AS n", "'x' AS label")


def check(rows, vectors, count):
    whole = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64).astype(object) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = (n * whole - sums).astype(object)
    assert {row.vec_id: row.deviation for row in rows} == dict(enumerate((centred ** 2).sum(axis=1)))
    near = (centred / n).astype(float)
    matrix = near.T @ near / n
    variances = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    values = np.array([[r.whitened for r in sorted(rows, key=lambda r: r.vec_id) if r.component == c] for c in range(1, count + 1)])
    assert len(rows) == n * count and {row.n for row in rows} == {n}
    assert np.abs(values @ values.T / n - np.eye(count)).max() < 1e-6
    assert max(row.identity_error for row in rows) < 1e-6
    for c in range(count):
        (share,) = {row.explained for row in rows if row.component == c + 1}
        assert share == pytest.approx(variances[c] / variances.sum(), rel=1e-6)
        axis = near.T @ values[c] / n / np.sqrt(variances[c])  # the component, from what was projected on it
        assert np.abs(matrix @ axis - variances[c] * axis).max() < 1e-6 * variances[0]


def test_components_of_made_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) + 50).tolist()
    check(whitening.whiten(table(spark, vectors).repartition(7)).collect(), vectors, 32)


def test_wide_range_stays_exact(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(50, 3)) * [1, 1e4, 3e9]).tolist()
    frame = table(spark, vectors)
    n = len(vectors)
    whole = np.array([[int(np.floor(64 * float(np.float32(c)))) for c in v] for v in vectors], object)
    _, sums, matrix = whitening.covariance(whitening.usable(frame, "embedding"), "embedding")
    assert list(sums) == list(whole.sum(axis=0) + n * 1_000_000)
    centred = n * whole - whole.sum(axis=0)
    assert matrix.tolist() == [[float((centred[:, a] * centred[:, b]).sum() / n ** 3) for b in range(3)] for a in range(3)]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [3.0, 1.0], None, [1.0, None], [nan, 1.0], [inf, 0.0], [-inf, 0.0], [], [1.0], [0.0, 5.0], [0.0, 5.0]]
    rows = whitening.whiten(table(spark, vectors)).collect()
    assert sorted({row.vec_id for row in rows}) == [0, 1, 9, 10] and {row.n for row in rows} == {4}
    assert whitening.whiten(table(spark, vectors)).columns == ["vec_id", "label", "component", "n", "deviation", "whitened", "explained", "identity_error"]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0
