"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

Entries are first cut to whole 64ths, so that all sums are exact.  Covariances come from squares only (polarisation):
the variance of every dimension and of the sum of every two dimensions is aggregated, and half the difference
between the variance of a sum and those of its parts is the covariance of the two.  Only such totals, whose number
depends on the dimensions alone, reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_table
from starforge.session import checkpoint_dir

STEPS = 64
COMPONENTS = 16
RANK_TOLERANCE = 1e-12
BATCH_ROWS = 1024
COMBINERS = 64
EXACT_BITS = 62


@dataclass
class Whitening:
    """Exact totals of the fit list and the scaled components, one per column."""

    count: int
    centre: np.ndarray
    rest: list[int]
    axes: np.ndarray
    explained: np.ndarray


def whole_steps(vector: str) -> Column:
    """The vector's entries in whole 64ths, as a long array; null for a null vector or one with a null or non-finite entry."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(entries, lambda c: F.floor(c * STEPS)))


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def exact(values: np.ndarray, terms: int, spread: int) -> np.ndarray:
    """``values`` as they are if sums of ``terms`` squares up to ``spread`` fit 64 bits, else as unbounded integers."""
    return values if terms * spread ** 2 < 1 << EXACT_BITS else values.astype(object)


def summed(parts: Iterator[np.ndarray]) -> np.ndarray | None:
    """The sum of arrays of one shape; None without any."""
    total = None
    for part in parts:
        total = part if total is None else total + part
    return total


def totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sums over ``vectors (steps)`` of the values that ``measure`` gives for a matrix of rows; None without rows.

    Each task packs its sums into one row, and ``COMBINERS`` tasks add these up before they reach the driver.
    """

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(summed(measure(matrix(batch.column("steps").slice(start, BATCH_ROWS)))
                             for batch in batches for start in range(0, batch.num_rows, BATCH_ROWS)))

    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(summed(pickle.loads(part) for batch in batches for part in batch.column("total").to_pylist()))

    def packed(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], names=["total"])

    parts = vectors.select("steps").mapInArrow(add_rows, "total binary").repartition(COMBINERS).mapInArrow(add_parts, "total binary")
    return summed(pickle.loads(r["total"]) for r in parts.collect())


def pair_variances(offsets: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension and of every sum of two dimensions, in order of the upper triangle."""
    size = offsets.shape[1]
    exact_offsets = exact(offsets, len(offsets), 2 * int(np.abs(offsets).max(initial=0)))
    parts = [(exact_offsets[:, i:i + 1] + exact_offsets[:, i + 1:]) for i in range(size)]
    return np.concatenate([(exact_offsets ** 2).sum(0), *[(p ** 2).sum(0) for p in parts]]).astype(object)


def covariance(count: int, rest: list[int], squares: np.ndarray) -> np.ndarray:
    """The covariance matrix from sums of squares about whole centres; ``rest`` are the sums that these centres leave."""
    size = len(rest)
    spread = [count * squares[i] - rest[i] ** 2 for i in range(size)]
    result, place = np.diag([v / count ** 2 for v in spread]).astype(float), size
    for i in range(size):
        for j in range(i + 1, size):
            both = count * squares[place] - (rest[i] + rest[j]) ** 2
            result[i, j] = result[j, i] = (both - spread[i] - spread[j]) / (2 * count ** 2)
            place += 1
    return result


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vectors (steps)``, arrays of one length.  None for a table without vectors or dimensions.

    Directions without variance are no components, so there may be fewer than asked for.
    """
    count = vectors.count()
    sums = totals(vectors, lambda rows: exact(rows, len(rows), 1 + int(np.abs(rows).max(initial=0))).sum(0).astype(object))
    if sums is None or not len(sums):
        return None
    centre = np.array([s // count for s in sums], np.int64)
    rest = [s % count for s in sums]
    spread = covariance(count, rest, totals(vectors, lambda rows: pair_variances(rows - centre)))
    values, axes = np.linalg.eigh(spread)
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > RANK_TOLERANCE * values.max()]
    return Whitening(count, centre, rest, axes[:, order] / np.sqrt(values[order]), values[order] / np.trace(spread))


def whitened(rows: np.ndarray, model: Whitening) -> np.ndarray:
    offsets = (rows - model.centre) - np.array([r / model.count for r in model.rest])
    return offsets @ model.axes


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, over all ``vectors (steps)``."""
    def products(rows: np.ndarray) -> np.ndarray:
        rows = whitened(rows, model)
        return np.vstack([rows.T @ rows, rows.sum(0)])

    total = totals(vectors, products) / model.count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(total) - 1)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``vectors (vec_id, embedding)`` and component, numbered from 1 by falling variance.

    The model is fitted on every distinct vector once, after cutting entries to whole 64ths.  ``n`` counts these,
    ``deviation`` is the exact sum over dimensions of the squared n-fold offset from the mean, ``whitened`` the scaled
    projection, ``explained`` the component's share of the variance and ``identity_error`` how far the whitened
    covariance is from the identity.  Null vectors and those with null or non-finite entries are left out, and so are
    vectors shorter than the longest, which lack entries.  Repeated rows give repeated results.  A table with fewer
    than two distinct vectors has no components and gives no rows.  Entries may reach a billion in size.
    """
    checkpoint_dir(vectors.sparkSession)
    cut = vectors.select("vec_id", whole_steps("embedding").alias("steps")).where("steps is not null")
    longest = cut.agg(F.max(F.size("steps"))).first()[0]
    cut = cut.where(F.size("steps") == F.lit(longest))
    distinct = cut.select("steps").distinct().checkpoint()
    model = fit_whitening(distinct, components)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not model.axes.size:
        return vectors.sparkSession.createDataFrame([], schema)
    error, size = identity_error(distinct, model), model.axes.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                rows = matrix(part.column("steps"))
                offsets = rows - model.centre
                offsets = exact(offsets, offsets.shape[1], model.count * (1 + int(np.abs(offsets).max())))
                gaps = ((offsets * model.count - np.array(model.rest, offsets.dtype)) ** 2).sum(1)
                gaps = pa.array(gaps).cast(pa.decimal128(38, 0)) if gaps.dtype != object else pa.array([Decimal(g) for g in gaps], pa.decimal128(38, 0))
                each = np.repeat(np.arange(len(rows)), size)
                every = lambda values: pa.array(np.tile(values, len(rows)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(each)), every(np.arange(1, size + 1, dtype=np.int32)), pa.array(np.full(len(each), model.count)),
                     gaps.take(pa.array(each)), pa.array(whitened(rows, model).ravel()), every(model.explained), pa.array(np.full(len(each), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return cut.mapInArrow(run, schema)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every sound vector of ``embeddings``; a deviation beyond 64 bits is null."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
