"""Whitened components against a decomposition of the whole covariance matrix."""

import numpy as np
import pytest

from customer_value.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, label int"


def whole(vectors: list[list[float]]):
    """Grid vectors, their centred rows, and the covariance's values and vectors."""
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    rows = x - x.sum(axis=0) / len(x)
    values, axes = np.linalg.eigh(rows.T @ rows / len(x))
    return x, rows, values[::-1], axes[:, ::-1]


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    scales = np.geomspace(1, 4000, 12)
    vectors = (rng.normal(size=(700, 12)) * scales @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).tolist()
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=5).collect()
    x, centred, values, axes = whole(vectors)
    got = np.zeros((len(x), 5))
    n, total = len(x), x.sum(axis=0)
    deviation = ((n * x - total) ** 2).sum(axis=1).tolist()
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-12
    want = (centred @ axes / np.sqrt(values))[:, :5]
    want *= np.sign((want * got).sum(axis=0))
    assert len(found) == 5 * n and np.abs(got - want).max() < 1e-9


def test_vectors_that_cannot_be_used_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i % 40, [float(i % 7), 2.0, float(i % 3), float(i % 7 + i % 3)], None) for i in range(60)]
    bad = [None, [], [1.0, None, 2.0, 3.0], [nan, 1.0, 1.0, 1.0], [1.0, inf, 1.0, 1.0], [1e300, 0.0, 0.0, 0.0]]
    docs = spark.createDataFrame([*good, *((99, v, 1) for v in bad), (None, good[0][1], 1)], SCHEMA)
    rows = whitening.whiten(docs).collect()
    # of four dimensions, one is constant and one the sum of two others
    assert len(rows) == 2 * 61 and {r.component for r in rows} == {1, 2}
    assert {r.n for r in rows} == {61} and 99 not in {r.vec_id for r in rows}
    assert max(r.identity_error for r in rows) < 1e-12
    assert whitening.whiten(docs.where("vec_id = 99")).count() == 0
    assert whitening.whiten(docs.where("vec_id IS NULL")).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    docs = spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(docs)
