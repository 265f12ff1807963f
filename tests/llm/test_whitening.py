"""Whitened embeddings equal a plain numpy computation, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playmart.llm.jobs import whitened_embeddings
from playmart.llm.whitening import fit_whitening, identity_error, pivoted_cholesky, rotate_columns, whiten

SCHEMA = "vec_id long, embedding array<float>, label string"


def plain(vectors: list[list[float]]):
    """Grid vectors, their exact sums over distinct ones, and all variances of these."""
    grid = [tuple(math.floor(64 * float(np.float32(c))) for c in v) for v in vectors]
    distinct = np.array(sorted(set(grid)), object)
    n, sums = len(distinct), distinct.sum(0)
    apart = (distinct.astype(float) - (sums / n).astype(float))
    return grid, n, sums, np.linalg.eigh(apart.T @ apart / n)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(1, 4, 12)).tolist()
    made = [(i, v, "x") for i, v in enumerate(vectors)]
    made += [(1000, vectors[0], None), (1000, vectors[0], None), (None, vectors[1], "y")]  # repeated vectors and keys
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    return made, [(2000 + i, v, "z") for i, v in enumerate(odd)]


def test_equals_numpy(spark, rows):
    good, odd = rows
    df = spark.createDataFrame(good + odd, SCHEMA).repartition(5)
    model, distinct = fit_whitening(df, most=8)
    grid, n, sums, (values, vectors) = plain([r[1] for r in good])
    assert model.n == n == 300
    assert model.sums.tolist() == list(sums)
    assert np.allclose(model.variances, values[::-1][:8], rtol=1e-12)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :8]).sum(0)), 1, atol=1e-12)
    assert identity_error(model, distinct) < 1e-12
    found = whiten(df, model).collect()
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0) for r in found) == sorted((r[0] is None, r[0] or 0) for r in good)
    at = {r[0]: g for r, g in zip(good, grid)}
    for r in found:
        exact = [n * x - s for x, s in zip(at[r["vec_id"]], sums)]
        assert r["deviation"] == sum(e * e for e in exact)
        assert np.allclose(r["whitened"], (np.array(exact, float) / n) @ model.components / np.sqrt(model.variances))


def test_far_from_zero(spark):
    """Entries of a million with differences of one keep all their precision."""
    rng = np.random.default_rng(6)
    vectors = (rng.integers(0, 9, (200, 5)) + 2.0**20).tolist()
    model, distinct = fit_whitening(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA), steps=1)
    apart = np.unique(np.array(vectors), axis=0) - 2.0**20
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(apart.T, bias=True))[::-1], rtol=1e-12)
    assert identity_error(model, distinct) < 1e-12


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 5.0], [2.0, 5.0]], 1)])
def test_little_variance(spark, vectors, components):
    df = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    model, distinct = fit_whitening(df)
    assert len(model.variances) == components
    assert identity_error(model, distinct) == pytest.approx(0, abs=1e-12)
    assert [len(r["whitened"]) for r in whiten(df, model).collect()] == [components] * sum(v is not None for v in vectors)


def test_deviation_beyond_64_bits(spark):
    df = spark.createDataFrame([(1, [3e7], ""), (2, [-3e7], ""), (3, [0.0], "")], SCHEMA)
    assert [r["deviation"] for r in whiten(df, fit_whitening(df)[0]).orderBy("vec_id").collect()][2] is not None
    big = spark.createDataFrame([(1, [1e30], ""), (2, [-1e30], "")], SCHEMA)
    assert [r["deviation"] for r in whiten(big, fit_whitening(big)[0]).collect()] == [None, None]


def test_factor_of_dependent_columns():
    x = np.random.default_rng(7).normal(size=(50, 4))
    x = np.hstack([x, x[:, :2] + x[:, 2:]])
    factor = pivoted_cholesky(x.T @ x)
    assert factor.shape == (6, 4)
    assert np.allclose(factor @ factor.T, x.T @ x)
    turned = rotate_columns(factor)
    products = turned.T @ turned
    assert np.allclose(products, np.diag(products.diagonal()), atol=1e-12)


def test_whole_table(spark, data):
    rows = whitened_embeddings(spark, str(data / "odd")).collect()
    assert {r["component"] for r in rows} == set(range(1, 17))
    assert max(r["identity_error"] for r in rows) < 1e-9
    assert len(rows) == 16 * 492
