"""Whitening against a direct eigendecomposition."""

import numpy as np
import pytest

from epitally.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("values", [
    [3.0], [5.0, 1.0], [1.0, 1.0, 1.0], [0.0, 0.0], [4.0, 1.0, 1.0, 1.0, 0.0], [1.0, 1 + 1e-9, 1e-12, 7.0], list(range(40))])
def test_components_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix, 32)
    assert np.allclose(found, sorted(values, reverse=True)[:32], atol=1e-13 * max(1, *values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, *values))


def test_polar_factor_is_orthogonal():
    matrix = np.random.default_rng(2).standard_normal((12, 12))
    factor = whitening.polar_factor(matrix)
    assert np.allclose(factor @ factor.T, np.eye(12), atol=1e-14)
    rest = factor.T @ matrix
    assert np.allclose(rest, rest.T, atol=1e-13)


def test_whitened_rows_equal_direct_solution(spark):
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2]).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7, points[7].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5),
           (905, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 as n", "2 as whitened").repartition(5)
    fit = whitening.fit_whitening(vectors, 4)
    found = whitening.whitened(vectors, fit).collect()
    assert sorted(row["vec_id"] for row in found) == sorted(i for i, _ in rows)

    grid = np.floor(64 * np.array([p for _, p in rows])).astype(np.int64) + 1_000_000
    centred = grid - grid.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(grid))
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    exact = ((len(grid) * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    got = {row["vec_id"]: row for row in found}
    ours = np.array([got[i]["whitened"] for i, _ in rows])
    assert np.allclose(ours * np.sign((ours * expected).sum(axis=0)), expected, atol=1e-9)
    assert [got[i]["deviation"] for i, _ in rows] == exact.tolist()
    assert whitening.identity_error(vectors, fit) < 1e-12


def test_tables_without_variance_or_rows(spark):
    assert whitening.fit_whitening(spark.createDataFrame([(1, None), (2, [])], SCHEMA)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)
    fit = whitening.fit_whitening(same)
    assert len(fit.values) == 0 and whitening.identity_error(same, fit) == 0
    assert [list(row) for row in whitening.whitened(same, fit).orderBy("vec_id").collect()] == [[1, [], 0], [2, [], 0]]
