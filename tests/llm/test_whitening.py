"""Eigenpairs and whitened vectors against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm.spectrum import count_above, leading, tridiagonal
from orderpulse.llm.whitening import fit, moments

drawn = np.random.default_rng(3)
turned = np.linalg.qr(drawn.standard_normal((30, 30)))[0]


@pytest.mark.parametrize("matrix", [
    np.cov(drawn.standard_normal((400, 50)).T),
    np.cov(drawn.standard_normal((10, 40)).T),
    turned @ np.diag([9.0, 9, 9, 5, 5, 4.9999999] + [1.0] * 24) @ turned.T,
    np.eye(12), np.ones((20, 20)), np.array([[3.0]]), np.array([[2.0, 1], [1, 2]]),
    np.diag([4.0, -7, 2, 0]), 1e-9 * np.cov(drawn.standard_normal((99, 9)).T),
], ids=["full", "few rows", "equal values", "identity", "rank 1", "one", "two", "indefinite", "small"])
def test_leading_eigenpairs(matrix):
    values, vectors = leading(matrix, 32)
    wanted = np.linalg.eigvalsh(matrix)[::-1]
    wanted = wanted[wanted > 1e-11 * np.abs(matrix).sum(axis=1).max()][:32]
    scale = np.abs(matrix).max()
    assert values.shape == wanted.shape and np.allclose(values, wanted, rtol=0, atol=1e-13 * scale * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * scale * len(matrix))


def test_nothing_varies():
    assert leading(np.zeros((4, 4)), 3)[0].size == leading(np.zeros((0, 0)), 3)[0].size == 0


def test_counts_by_pivots():
    matrix = np.cov(drawn.standard_normal((60, 20)).T)
    values = np.linalg.eigvalsh(matrix)
    shifts = np.concatenate([[-1, 99], (values[1:] + values[:-1]) / 2])
    assert count_above(*tridiagonal(matrix), shifts).tolist() == [(values > s).sum() for s in shifts]


def test_whitened_vectors(spark):
    vectors = drawn.standard_normal((300, 6)) @ drawn.standard_normal((6, 6)) + 1000
    bad = [None, [], [1.0, None] + [1.0] * 4, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(-1, v, None) for v in bad]
    table = spark.createDataFrame(rows, "vec_id bigint, v array<double>, components string").repartition(5)
    model = fit(table, "v", 4)
    assert model.moments.n == 300
    found = {r[0]: r[1] for r in table.select("vec_id", model.apply(F.col("v"))).where("vec_id >= 0").collect()}
    assert table.where("vec_id < 0").select(model.apply(F.col("v")).alias("w")).where("w is not null").count() == 0
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    wanted = (vectors - vectors.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i] for i in range(300)])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_whole_numbers_are_summed_exactly(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame([([big, 1],), ([big, 2],), ([0, 0],)], "v array<bigint>")
    assert moments(rows).sums.tolist() == [2 * big, 3]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_without_variance_there_are_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    model = fit(table)
    assert not len(model.values)
    assert all(not r[0] for r in table.select(model.apply(F.col("embedding"))).collect())


def test_unequal_lengths_are_refused(spark):
    with pytest.raises(Exception, match="length"):
        fit(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "embedding array<double>"))
