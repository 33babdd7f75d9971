"""Whitening against a dense eigendecomposition, and the rank-one updates behind it."""

import numpy as np
import pytest

from stowage.llm import rank_one
from stowage.llm.whitening import whiten


def test_updates_equal_a_dense_decomposition():
    rng = np.random.default_rng(1)
    spread = np.floor(rng.normal(size=(400, 12)) * 20)
    flat = spread.copy()
    flat[:, 3], flat[:, 5:9] = flat[:, 4], 7  # equal columns and columns without spread
    for rows in (spread, flat, spread[:3], np.zeros((5, 12))):
        halves = [rank_one.with_rows(rank_one.empty_spectrum(12), x) for x in (rows[:len(rows) // 2], rows[len(rows) // 2:])]
        both = rank_one.merged(*halves)
        scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
        size = max(1, np.abs(scatter).max())
        assert np.abs(both.vectors * both.values @ both.vectors.T - scatter).max() < 1e-12 * size
        assert np.abs(both.vectors.T @ both.vectors - np.eye(12)).max() < 1e-12
        assert both.mean == pytest.approx(rows.mean(0))


def _rows(spark, vectors):
    schema = "vec_id long, embedding array<float>, label int, x string"
    return spark.createDataFrame([(i, v, 0, "clash") for i, v in enumerate(vectors)], schema)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, .5, .1]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [3e38] * 6]
    got = whiten(_rows(spark, vectors + vectors[:50] + odd).repartition(5)).toPandas()
    whole = np.floor(256 * np.array(vectors, np.float64))
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 350 * 4 and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    sums = fit.sum(0).astype(int)
    for component, mine in got.groupby("component"):
        mine = mine.sort_values("vec_id")
        want = (whole - fit.mean(0)) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        want = np.concatenate((want, want[:50]))
        assert np.abs(mine.whitened * np.sign(mine.whitened.iloc[0] * want[0]) - want).max() < 1e-8
        assert mine.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum())
        exact = [sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(x, sums)) for x in whole]
        assert mine.deviation.tolist() == exact + exact[:50]


def test_vectors_without_spread(spark):
    assert whiten(_rows(spark, [])).collect() == []
    assert whiten(_rows(spark, [None])).collect() == []
    got = whiten(_rows(spark, [[1.0, 2.0]] * 3)).collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 0, 0.0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0, 0.0)] * 3


def test_deviation_beyond_a_long_is_null(spark):
    got = whiten(_rows(spark, [[0.0], [4e9]])).collect()
    assert [r.deviation for r in got] == [None, None]
