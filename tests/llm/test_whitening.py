"""Whitening against a direct computation with exact fractions; all vectors are made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from starforge.llm.whitening import whiten


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)


def by_force(rows):
    """Distinct cut vectors, their covariance matrix, and each row's offset from the mean."""
    cut = {i: tuple(math.floor(64 * c) for c in v) for i, v in rows}
    fit = sorted(set(cut.values()))
    mean = [Fraction(sum(v[d] for v in fit), len(fit)) for d in range(len(fit[0]))]
    offsets = [[v[d] - mean[d] for d in range(len(mean))] for v in fit]
    spread = np.array([[float(sum(o[a] * o[b] for o in offsets) / len(fit)) for b in range(len(mean))] for a in range(len(mean))])
    return len(fit), spread, {i: [v[d] - mean[d] for d in range(len(mean))] for i, v in cut.items()}


@pytest.mark.parametrize("scale", [1, 3_000_000])
def test_equals_direct_computation(spark, scale):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(200, 5)) * [3, 2, 1, .5, .2] + 7) * scale
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v) for i, v in rows[:20]]
    found = whiten(frame(spark, [(i, v, "x") for i, v in rows])).collect()
    n, spread, offsets = by_force(rows)
    values, axes = np.linalg.eigh(spread)
    assert len(found) == 5 * len(rows)
    for r in found:
        place = 5 - r.component
        wanted = float(np.array([float(o) for o in offsets[r.vec_id]]) @ axes[:, place]) / math.sqrt(values[place])
        assert r.n == n and abs(abs(r.whitened) - abs(wanted)) < 1e-6
        assert int(r.deviation) == sum((n * o) ** 2 for o in offsets[r.vec_id])
        assert abs(r.explained - values[place] / values.sum()) < 1e-9 and r.identity_error < 1e-6


def test_unsound_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], ""), (2, [0.0, 0.5], None), (3, None, ""), (4, [nan, 1.0], ""), (5, [inf, 1.0], ""), (6, [None, 1.0], ""),
            (7, [1.0], ""), (8, [], ""), (2, [0.0, 0.5], ""), (None, [2.0, 2.0], "")]
    found = whiten(frame(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in found} == {3}


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, [], "")]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(frame(spark, rows)).count() == 0


def test_flat_dimensions_are_no_components(spark):
    found = whiten(frame(spark, [(i, [float(i), 1.0, 2.0 * i], "") for i in range(9)])).collect()
    assert {r.component for r in found} == {1} and abs(found[0].explained - 1) < 1e-9
