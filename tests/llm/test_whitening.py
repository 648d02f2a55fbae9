"""Singular values, directions and whitened rows against numpy's dense solvers."""

import numpy as np
import pytest

from propensity.llm import whitening as W


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
@pytest.mark.parametrize("kind", ["random", "graded", "equal", "flat"])
def test_leading_directions_match_a_dense_solver(size, kind):
    rng = np.random.default_rng(size)
    a = rng.standard_normal((size, size))
    if kind == "graded":
        a = a @ np.diag(10.0 ** -np.linspace(0, 8, size))
    elif kind == "equal":
        a = 3 * np.linalg.qr(a)[0]
    elif kind == "flat":
        a[:, (size + 1) // 2:] = 0
    values, vectors, total = W.leading_directions(a, 16)
    exact = np.linalg.svd(a, compute_uv=False) ** 2
    assert len(values) == min(16, (size + 1) // 2 if kind == "flat" else size)
    assert values == pytest.approx(exact[:len(values)], rel=1e-12) and total == pytest.approx(exact.sum())
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(a.T @ (a @ vectors) - vectors * values).max() < 1e-13 * exact[0] * size


def _rows(spark, vectors):
    # the columns "n" and "vector" clash with names the operator uses itself
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, n string, vector string")


def test_whitened_rows_match_a_dense_solver(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).tolist()
    odd = [None, [0.5, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    out = W.whiten(_rows(spark, [*vectors, *vectors[:50], *odd]), components=4).toPandas()
    x = np.floor(np.array([*vectors, *vectors[:50]]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums, centred = len(fit), fit.sum(axis=0), fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(out) == 4 * len(x) and set(out.n) == {n} and out.identity_error.max() < 1e-10
    for component in range(1, 5):
        own = out[out.component == component].sort_values("vec_id")
        expected = (x - fit.mean(axis=0)) @ directions[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ own.whitened)
        assert own.whitened.to_numpy() == pytest.approx(sign * expected, abs=1e-9)
        assert own.explained.iloc[0] == pytest.approx(values[-component] / values.sum())
        assert own.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_tables_without_variance_give_no_rows(spark):
    assert W.whiten(_rows(spark, [])).count() == 0
    assert W.whiten(_rows(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert W.whiten(_rows(spark, [None, [1.0, 2.0]])).count() == 0
    # two distinct vectors lie on one line
    assert {r.component for r in W.whiten(_rows(spark, [[1.0, 2.0], [3.0, 4.0]])).collect()} == {1}
