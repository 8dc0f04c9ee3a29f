"""Whitened embeddings against numpy's own eigenvectors, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sweepledger.llm.whitening import spectrum, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, component string, n string"


def table(spark, vectors: list) -> object:
    """Vectors with columns whose names the operator uses itself."""
    return spark.createDataFrame([(k, v, "a", "b", "c") for k, v in enumerate(vectors)], SCHEMA)


def test_equals_a_plain_computation(spark):
    random = np.random.default_rng(5)
    turned = np.linalg.qr(random.normal(size=(7, 7)))[0]
    vectors = (random.normal(size=(300, 7)) * [5, 4, 3, 2, 1, 0.5, 0.1] @ turned).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200 + [None, [], [None] * 7, [1.0] * 6 + [math.nan], [1.0] * 6 + [math.inf], [1.0] * 6 + [-math.inf], [-0.0] * 7]
    kept = {k: [math.floor(256 * c) for c in v] for k, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(map(tuple, kept.values()))))
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = whiten_embeddings(table(spark, vectors)).collect()
    assert len(rows) == 4 * len(kept) and {r.vec_id for r in rows} == set(kept) and {r.n for r in rows} == {n}
    signs = {}
    for r in rows:
        x, k = np.array(kept[r.vec_id]), r.component
        assert r.deviation == sum(int(v) ** 2 for v in n * x - total)
        want = float((x - total / n) @ axes[:, -k] / math.sqrt(values[-k]))
        sign = signs.setdefault(k, 1 if want * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    assert set(signs) == {1, 2, 3, 4}


def test_vectors_without_variance(spark):
    rows = whiten_embeddings(table(spark, [[1.0, 2.0], [1.0, 2.0]])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(1, 1, 0, None, None, None), (2, 1, 0, None, None, None)] * 2
    flat = whiten_embeddings(table(spark, [[0.0, 1.0], [1.0, 1.0], [1.0, 1.0]])).orderBy("vec_id", "component").collect()
    assert [None if r.whitened is None else abs(round(r.whitened, 9)) for r in flat] == [1, None] * 3
    assert [r.explained for r in flat[:2]] == [1, 0] and flat[0].identity_error < 1e-12


def test_no_vectors_and_uneven_ones(spark):
    assert whiten_embeddings(table(spark, [None])).count() == 0
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whiten_embeddings(table(spark, [[1.0], [1.0, 2.0]]))


@pytest.mark.parametrize("matrix", [
    np.zeros((3, 3)), np.eye(4), np.ones((6, 6)), np.kron(np.eye(3), [[1, 0.5], [0.5, 1]]), np.array([[1, 1, 0], [1, 1, 1], [0, 1, 1.0]]),
    np.cov(np.random.default_rng(1).normal(size=(9, 40)) * np.geomspace(1, 1e-6, 9)[:, None]), np.array([[2.0]]),
])
def test_spectrum(matrix):
    values, vectors = spectrum(matrix)
    size = np.abs(matrix).max() or 1
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(vectors * values @ vectors.T, matrix, atol=1e-13 * size)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * size)
