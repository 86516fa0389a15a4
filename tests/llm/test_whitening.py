"""Whitening against the eigenvectors of the covariance matrix, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwise.llm import whitening


def _triangle(rows: np.ndarray) -> np.ndarray:
    out = np.zeros((rows.shape[1], rows.shape[1]))
    found = np.linalg.qr(rows - rows.mean(0), mode="r")
    out[: len(found)] = found
    return out


RNG = np.random.default_rng(5)
SAMPLES = {
    "independent": RNG.normal(size=(400, 24)),
    "very different scales": RNG.normal(size=(300, 9)) * 10.0 ** -np.arange(9),
    "fewer rows than dimensions": RNG.normal(size=(6, 12)),
    "few dimensions filled": RNG.normal(size=(200, 3)) @ RNG.normal(size=(3, 10)),
    "equal variances": np.vstack([np.eye(8), -np.eye(8)]) * [9, 9, 9, 4, 4, 4, 1, 0],
    "all rows equal": np.full((7, 5), 3.0),
    "one dimension": RNG.normal(size=(9, 1)),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_directions_are_eigenvectors(name):
    triangle = _triangle(SAMPLES[name])
    square = triangle.T @ triangle
    want = np.linalg.eigvalsh(square)[::-1]
    directions, values = whitening.principal_directions(triangle, 10)
    assert len(values) == min(10, np.linalg.matrix_rank(triangle))
    scale = max(want[0], 1e-300)
    assert np.allclose(values / scale, want[: len(values)] / scale, atol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    assert np.allclose(square @ directions / scale, directions * values / scale, atol=1e-12)


def test_small_singular_values_keep_their_digits():
    """A bidiagonal matrix whose determinant is known exactly: the product of the squared values must match it."""
    diagonal, above = 10.0 ** -np.arange(0, 12, 2), np.full(5, 0.5) * 10.0 ** -np.arange(0, 10, 2)
    found = whitening.squared_singular_values(diagonal**2, above**2)
    assert np.prod(np.array(found) / sorted(diagonal**2)) == pytest.approx(1.0, rel=1e-12)


@pytest.fixture(scope="module")
def embeddings(spark):
    """Vectors with a copy that counts once, a repeated id, and rows that drop out."""
    vectors = [[float(x) for x in row] for row in RNG.normal(size=(120, 6)) * [3, 2, 1, 1, 0.5, 0.2]]
    bad = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors, *vectors[:1] * 50, *bad])] + [(3, vectors[4], "clash"), (None, vectors[5], "clash")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened string").repartition(5)
    return df.withColumn("vector", whitening.on_grid(F.col("embedding"), 64, 1_000_000)).where("vector is not null")


def test_whitened_vectors_have_unit_covariance(spark, embeddings, monkeypatch):
    monkeypatch.setattr(whitening, "STACKED", 2)  # so that triangles are stacked more than once
    distinct = whitening.distinct_vectors(embeddings).repartition(5)
    model = whitening.fit_whitening(distinct, 4)
    grid = np.array([r["vector"] for r in distinct.collect()])
    assert model.rows == len(grid) == 120 and model.sums == grid.sum(0).tolist()
    centred = grid - grid.mean(0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(grid))
    assert np.allclose(model.variances, variances[::-1][:4]) and model.total_variance == pytest.approx(variances.sum())
    assert whitening.identity_error(distinct, model) < 1e-10
    rows = whitening.whiten(embeddings, model).collect()
    assert len(rows) == embeddings.count() == 172
    for row in rows:
        want = (np.array(row["vector"]) - grid.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(row["whitened"]), np.abs(want), atol=1e-8)


def test_no_vectors_and_equal_vectors(spark, embeddings):
    assert whitening.fit_whitening(whitening.distinct_vectors(embeddings.limit(0)), 4) is None
    one = whitening.distinct_vectors(embeddings.where("vec_id = 0"))
    model = whitening.fit_whitening(one, 4)
    assert (model.rows, len(model.variances), whitening.identity_error(one, model)) == (1, 0, 0.0)
    assert [r["whitened"] for r in whitening.whiten(embeddings.where("vec_id = 0"), model).collect()] == [[]]
