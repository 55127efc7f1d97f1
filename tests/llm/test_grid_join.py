"""The grid order join against all pairs in NumPy; all vectors are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from starforge.llm import grid_join
from starforge.llm.grid_join import in_grid_order, near_blocks, near_vectors, principal_axes


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string").repartition(3)


def by_force(rows, min_cosine=0.95):
    """Each row's links and the least id of its component."""
    sound = [v is not None and None not in v and bool(np.isfinite(v).all()) and any(v) for _, v, _ in rows]
    size = max((len(v) for _, v, _ in rows if v), default=1)
    units = np.array([[*v, *[0.0] * (size - len(v))] if s else [0.0] * size for (_, v, _), s in zip(rows, sound)], float)
    units[sound] /= np.linalg.norm(units[sound], axis=1, keepdims=True)
    linked = units @ units.T >= min_cosine
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    while True:
        lower = np.minimum(component, np.where(linked, component, len(rows)).min(1))
        if (lower == component).all():
            break
        component = lower
    ids = [i if i is not None else 10**9 for i, _, _ in rows]
    least = {c: min(ids[i] for i in np.flatnonzero(component == c)) for c in set(component)}
    return Counter((i, int(n), least[c] if least[c] < 10**9 else None) for (i, _, _), n, c in zip(rows, linked.sum(1), component))


def clustered(seed, groups=60, size=6):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        base, spread = rng.normal(size=size), rng.choice([0.02, 0.1, 0.3])
        for _ in range(rng.integers(1, 12)):
            vector = base + spread * rng.normal(size=size)
            rows += [vector * rng.uniform(0.1, 9)] * rng.choice([1, 1, 1, 3])
    return [(7 * i + 1, [float(np.float32(c)) for c in v], "x") for i, v in enumerate(rows)]


@pytest.mark.parametrize("seed, bits, run", [(1, 13, 512), (2, 4, 4), (3, 3, 8)])
def test_equals_all_pairs(spark, monkeypatch, seed, bits, run):
    monkeypatch.setattr(grid_join, "BLOCK_BITS", bits)
    monkeypatch.setattr(grid_join, "PART_ROWS", 8 << bits)
    monkeypatch.setattr(grid_join, "RUN_ROWS", run)
    rows = clustered(seed)
    found = near_vectors(frame(spark, rows)).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found) == by_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, ""), (2, [0.0, 0.0], ""), (3, [nan, 1.0], None), (4, [1.0, None], ""), (5, [inf, 1.0], ""), (6, [], ""),
            (9, [1.0, 0.0], ""), (8, [2.0, 0.1], ""), (9, [1.0, 0.0], ""), (10, [3.0], ""), (None, [1.0, 0.0], ""), (None, [0.0, 5.0], ""), (11, [1e-30, 0.0], "")]
    found = near_vectors(frame(spark, rows)).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found) == by_force(rows)


def test_unsound_and_empty_tables(spark):
    assert near_vectors(frame(spark, [])).count() == 0
    assert [tuple(r) for r in near_vectors(frame(spark, [(3, None, "")])).collect()] == [(3, 0, 3, True)]


def test_distant_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "BLOCK_BITS", 3)
    rows = [(i, [float(np.cos(i / 100)), float(np.sin(i / 100))], "") for i in range(600)]
    vectors = frame(spark, rows).select("embedding").withColumn("copies", grid_join.F.lit(1))
    ordered = in_grid_order(vectors, principal_axes(vectors, 2), 0.1)
    blocks = ordered.select("block").distinct().count()
    assert blocks >= 75 and near_blocks(ordered, 2, 0.1).count() < blocks * (blocks + 1) / 2 / 4
