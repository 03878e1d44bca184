"""Whitening against numpy, on vectors made up for the tests."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from tiffin.llm import whitening
from tiffin.llm.whitening import whitened_embeddings, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, x int, size string, component string"


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, 1, 2, "a", "b") for k, v in enumerate(rows)], SCHEMA)


def check(got, given: dict[int, list[float]], components: int) -> None:
    """Compare rows with a whitening of the distinct whole-number vectors by numpy."""
    x = {k: tuple(math.floor(256 * float(np.float32(c))) for c in v) for k, v in given.items()}
    fit = np.array(sorted(set(x.values())), dtype=object)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.astype(float).T, bias=True).reshape(fit.shape[1], -1))
    assert sorted((r.vec_id, r.component) for r in got) == [(k, c + 1) for k in sorted(x) for c in range(components)]
    by_component = {}
    for r in got:
        own = np.array(x[r.vec_id], dtype=object)
        assert (r.n, r.deviation) == (n, ((n * own - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        expected = (own - sums / n).astype(float) @ directions[:, -r.component] / math.sqrt(values[-r.component])
        by_component.setdefault(r.component, []).append((r.whitened, expected))
    for pairs in by_component.values():
        a, b = np.array(pairs).T
        assert min(abs(a - b).max(), abs(a + b).max()) < 1e-6


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(0)
    rows = (rng.standard_normal((200, 7)) * [5, 3, 2, 1, 1, 1, 0.1]).tolist()
    rows += [rows[0]] * 50
    odd = [None, [], [None] * 7, [float("nan")] * 7, [1.0] * 6 + [float("inf")]]
    got = whitened_vectors(vectors(spark, [*rows, *odd])).collect()
    check(got, dict(enumerate(rows)), 4)


def test_lengths_are_fitted_apart(spark):
    rng = np.random.default_rng(1)
    long_, short = rng.standard_normal((40, 5)).tolist(), rng.standard_normal((9, 2)).tolist()
    got = whitened_vectors(vectors(spark, long_ + short)).collect()
    check([r for r in got if r.vec_id < 40], dict(enumerate(long_)), 4)
    check([r for r in got if r.vec_id >= 40], dict(enumerate(short, 40)), 2)


def test_equal_variances_and_missing_directions(spark):
    """Two equal variances still get two components at right angles; flat directions get none."""
    square = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]]
    got = whitened_vectors(vectors(spark, square)).collect()
    assert len(got) == 8 and all(r.identity_error < 1e-12 and r.explained == pytest.approx(0.5) for r in got)
    assert whitened_vectors(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitened_vectors(vectors(spark, [])).count() == 0


def test_huge_entries_stay_exact(spark):
    got = whitened_vectors(vectors(spark, [[2.0 ** 40, 1.0], [0.0, 0.0], [-2.0 ** 30, 5.0]])).collect()
    assert {r.deviation for r in got} == {None}
    assert all(r.identity_error < 1e-9 for r in got)


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(2)
    half = rng.integers(-9, 10, (6, 6)).astype(object)
    half[3] = half[2]
    matrix = half @ half.T
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6, atol=1e-3)
    roots = whitening.largest_roots(polynomial, 6, int(np.trace(matrix)))
    assert np.allclose([float(r) for r in roots], np.linalg.eigvalsh(matrix.astype(float))[::-1][:5])
    # (t - 1)(t - 2)^2: roots at the tested number do not exceed it.
    assert [whitening.roots_above([-4, 8, -5, 1], low, 1) for low in (0, 2, 3, 4)] == [3, 2, 2, 0]
    assert whitening.largest_roots([-4, 8, -5, 1], 3, 5)[0] == pytest.approx(Fraction(2))


def test_embeddings_table(spark, sf):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()}
    check(whitened_embeddings(spark, sf).collect(), table, 4)
