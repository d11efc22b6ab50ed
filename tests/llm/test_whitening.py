"""Whitening against exact fractions and NumPy, on small vectors made up for the test."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from clickscope.llm.whitening import whiten

RNG = np.random.default_rng(3)
SCHEMA = "vec_id long, embedding array<float>, component string"


def rows_of(vectors: np.ndarray) -> list[tuple]:
    return [(k, v.tolist(), "x") for k, v in enumerate(vectors)]


def test_components_match_a_plain_solution(spark):
    vectors = (RNG.normal(size=(200, 6)) @ RNG.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[40:60] = vectors[0]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, "x"), (901, [nan] * 6, "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [inf] * 6, "x"),
           (904, [], "x"), (905, [1.0] * 3, None)]
    found = whiten(spark.createDataFrame(rows_of(vectors) + odd, SCHEMA).repartition(5), "vec_id", "embedding", 4).collect()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    value, direction = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * n and {r.n for r in found} == {n}
    assert {(r.vec_id, r.deviation) for r in found} == {(k, int(((n * v - total) ** 2).sum())) for k, v in enumerate(x)}
    white = np.zeros((n, 4))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert abs(r.explained - value[-r.component] / value.sum()) < 1e-9
    plain = (x - total / n) @ direction[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-6)
    error = np.abs(np.cov(white.T, bias=True) - np.eye(4)).max()
    assert error < 1e-9 and all(abs(r.identity_error - error) < 1e-9 for r in found)


def test_large_entries_stay_exact(spark):
    vectors = np.array([[2.0**30, 1.0], [-(2.0**30), 0.5], [2.0**29, 0.25]])
    found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA), "vec_id", "embedding").collect()
    x = [[int(64 * c) + 1_000_000 for c in v] for v in vectors]
    mean = [Fraction(sum(column), 3) for column in zip(*x)]
    exact = [int(9 * sum((c - m) ** 2 for c, m in zip(v, mean))) for v in x]
    assert {(r.vec_id, r.deviation) for r in found} == {(k, v if v < 1 << 63 else None) for k, v in enumerate(exact)}


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame(rows_of(np.ones((3, 2))), SCHEMA)
    found = whiten(same, "vec_id", "embedding").collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in found] == [(0, None, 0.0, 0.0)] * 6
    assert whiten(same.limit(0), "vec_id", "embedding").count() == 0
