"""Whitening against a dense eigenvalue solution."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.whitening import grid_vectors, leading_eigenvectors, learn_whitening, whiten


def embeddings(spark, rows):
    """A table of vectors with columns whose names the operator also uses for itself."""
    return spark.createDataFrame([(i, v, 1.0, "n") for i, v in rows],
                                 "vec_id long, embedding array<float>, x double, value string")


def test_whitened_rows_are_those_of_a_dense_solution(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (draw.standard_normal(12) * np.arange(1, 13)).tolist()) for i in range(200)]
    rows.append(rows[7])
    unusable = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1.0]]
    table = embeddings(spark, rows + [(900 + i, v) for i, v in enumerate(unusable)]).repartition(3)
    vectors = grid_vectors(table)
    model = learn_whitening(vectors, 5)
    found = {r.vec_id: r for r in whiten(vectors, model).collect()}
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    whitened = np.array([found[i].whitened for i, _ in rows])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert set(found) == set(range(200)) and model.rows == n and model.identity_error < 1e-12
    assert np.allclose(model.variances / model.total_variance, values[:-6:-1] / values.sum(), rtol=1e-12)
    assert [int(found[i].deviation) for i, _ in rows] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_rows_have_no_components_and_an_empty_table_no_model(spark):
    same = grid_vectors(embeddings(spark, [(i, [1.0, 2.0]) for i in range(5)]))
    assert len(learn_whitening(same).variances) == 0
    assert learn_whitening(grid_vectors(embeddings(spark, []))) is None


@pytest.mark.parametrize("spread", [np.linspace(1, 5, 300), np.repeat([4.0, 1.0], [10, 290])])
def test_few_of_many_directions_reach_double_precision(spread):
    """The subspace stays smaller than the space here, so corrections, locking and restarts decide."""
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((300, 300)))[0]
    matrix = turn * spread ** 2 @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenvectors(lambda block: matrix @ block, 300, 8)
    assert np.allclose(values, np.sort(spread)[:-9:-1] ** 2, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)
