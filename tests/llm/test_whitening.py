"""Whitened embeddings against numpy's eigenvectors, with ties, odd rows and tables without spread."""

import math

import numpy as np
import pytest
from textnb.llm import whitening as wh


def table(spark, rows, folder):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{folder}/embeddings.parquet")
    return wh.whitened_embeddings(spark, folder).toPandas()


def test_components_equal_those_of_numpy(spark, scratch):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0, 0.2]).astype(np.float32).tolist()
    odd = [None, [], [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.inf] * 6, [math.nan] + [0.0] * 5, [3e38] * 6]
    rows = [(i, v, "own") for i, v in enumerate(vectors + [vectors[0]] * 50 + odd)]
    found = table(spark, rows + [(None, vectors[1], None)], scratch)
    assert len(found) == 251 * 5 and set(found.component) == {1, 2, 3, 4, 5}

    grid = lambda vs: np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vs])
    x = np.array(sorted(set(map(tuple, grid(vectors)))))
    centre = x.mean(axis=0)
    values, components = np.linalg.eigh((x - centre).T @ (x - centre) / len(x))
    values, components = values[::-1][:5], components[:, ::-1][:, :5]
    expected = (grid(vectors) - centre) @ components / np.sqrt(values)
    first = found[found.vec_id < 200].sort_values(["vec_id", "component"])
    whitened = first.whitened.to_numpy().reshape(-1, 5)
    assert np.abs(whitened - expected * np.sign((whitened * expected).sum(axis=0))).max() < 1e-8
    assert np.allclose(first.explained[:5], values / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9 and set(found.n) == {len(x)}
    exact = ((len(x) * grid(vectors) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (first.deviation.to_numpy().reshape(-1, 5)[:, 0] == exact).all()


def test_tables_without_spread_have_no_components(spark, scratch):
    assert len(table(spark, [], f"{scratch}/empty")) == 0
    assert len(table(spark, [(1, None, None)], f"{scratch}/null")) == 0
    assert len(table(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], f"{scratch}/equal")) == 0


def test_deviations_beyond_64_bits_are_null(spark, scratch):
    found = table(spark, [(1, [0.0, 1e9], None), (2, [1.0, -1e9], None), (3, [5.0, 0.0], None)], scratch)
    assert len(found) == 6 and found.identity_error.max() < 1e-6
    assert found.groupby("vec_id").deviation.max().fillna(-1).tolist() == [-1, -1, 331_776]


@pytest.mark.parametrize("diagonal", [[5, 5, 5, 3, 0, 0], [1, 1], [0, 0, 0], [9], [2**80, 2**80 - 1, 7]])
def test_roots_with_ties(diagonal):
    size = len(diagonal)
    matrix = np.diag(np.array(diagonal, object))
    polynomial = wh.characteristic_polynomial(matrix)
    expected = [1]
    for root in diagonal:
        expected = [a - root * b for a, b in zip(expected + [0], [0] + expected)]
    assert polynomial == expected
    roots = wh.largest_roots(polynomial, 16)
    assert [a / 2**b for a, b in roots] == pytest.approx(sorted((r for r in diagonal if r), reverse=True))
    vectors = wh.null_vectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(len(roots)), atol=1e-12) and vectors.shape == (len(roots), size)


def test_polynomial_of_a_full_matrix():
    rng = np.random.default_rng(2)
    factor = rng.integers(-9, 9, (5, 7)).astype(object)
    matrix = factor @ factor.T
    polynomial = wh.characteristic_polynomial(matrix)
    power, total = np.eye(5, dtype=int).astype(object), np.zeros((5, 5), object)
    for c in reversed(polynomial):
        total, power = total + c * power, power @ matrix
    # A matrix is a root of its own characteristic polynomial.
    assert not total.any()
