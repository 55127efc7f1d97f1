"""Link embeddings whose cosine is at or above a threshold, by an epsilon grid order join.

On unit vectors a cosine bound is a distance bound.  Distinct vectors are sorted by the cells that a grid with this
distance as its side puts them in, along the leading principal components, and cut into blocks.  The sequence is
joined with itself recursively: Spark starts with the whole sequence, splits the intervals of each pair and drops
pairs whose bounding boxes are too far apart.  The blocks that remain meet in tasks of two blocks each, which go on
splitting in the same way and compare only runs that may hold links.  A task returns, for each of its vectors, a
count of links and one link of a spanning forest, never the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.session import checkpoint_dir
from starforge.sources.tables import read_table

MIN_COSINE = 0.95
LEADING = 8
BLOCK_BITS = 13
BLOCK_ROWS = 1 << BLOCK_BITS
PART_ROWS = 2 * BLOCK_ROWS
RUN_ROWS = 512
FANOUT_BITS = 3
SLACK = 1e-9


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Lists as rows of a double matrix, shorter ones padded with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), size))
    rows[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the greatest entry is scaled first, so that squares neither vanish nor overflow."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def comparable(vectors: DataFrame) -> DataFrame:
    """``vectors`` whose embedding has only finite entries and not all of them zero."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(finite & F.exists("embedding", lambda c: c != 0))


def principal_axes(distinct: DataFrame, size: int) -> np.ndarray:
    """The leading principal components of ``distinct (embedding)`` as columns, from moments that Spark sums."""
    padded = F.concat(F.transform("embedding", lambda c: c.cast("double")), F.array_repeat(F.lit(0.0), F.lit(size) - F.size("embedding")))
    if len(distinct.take(2)) < 2:
        return np.eye(size)[:, :LEADING]
    units = Normalizer(inputCol="vector", outputCol="unit").transform(distinct.select(array_to_vector(padded).alias("vector")))
    return PCA(k=min(LEADING, size), inputCol="unit", outputCol="leading").fit(units).pc.toArray()


def in_grid_order(distinct: DataFrame, axes: np.ndarray, side: float) -> DataFrame:
    """``distinct`` with its ``leading`` coordinates, ``place`` in grid order and ``block``.  Checkpointed, so places are final."""
    size, kept = axes.shape[0], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                leading = unit_rows(matrix(part.column("embedding"), size)) @ axes
                ends = pa.array(np.arange(len(leading) + 1) * leading.shape[1], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.ravel())) for v in (leading, np.floor(leading / side).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], names=[*part.schema.names, "leading", "cell"])

    placed = distinct.mapInArrow(run, f"{kept}, leading array<double>, cell array<int>")
    parts = 1 + distinct.count() // PART_ROWS
    ordered = (placed.repartitionByRange(parts, "cell", "leading").sortWithinPartitions("cell", "leading")
               .withColumn("place", F.monotonically_increasing_id()).drop("cell").checkpoint())
    # The id counts a partition's rows in its lower 33 bits, so it numbers the sorted sequence, with gaps.
    inner = F.shiftright(F.col("place").bitwiseAND((1 << 33) - 1), BLOCK_BITS)
    bits = int(ordered.agg(F.max(inner)).first()[0]).bit_length()
    return ordered.withColumn("block", F.shiftleft(F.shiftright("place", 33), bits) + inner)


def box_gap(left: str, right: str) -> Column:
    """Squared distance between the bounding boxes ``<side>.low`` and ``<side>.high``."""
    apart = F.zip_with(F.zip_with(f"{left}.low", f"{right}.high", lambda a, b: a - b), F.zip_with(f"{right}.low", f"{left}.high", lambda a, b: a - b),
                       lambda a, b: F.greatest(a, b, F.lit(0.0)))
    return F.aggregate(apart, F.lit(0.0), lambda total, gap: total + gap * gap)


def near_blocks(ordered: DataFrame, size: int, reach: float) -> DataFrame:
    """Pairs ``(a, b)`` of blocks, ``a <= b``, that may hold vectors within ``reach``; found by splitting intervals."""
    each = lambda pick: F.array(*[pick(F.get("leading", F.lit(i))) for i in range(size)])
    level = ordered.groupBy(F.col("block").alias("node")).agg(each(F.min).alias("low"), each(F.max).alias("high")).checkpoint()
    top, levels = level.agg(F.max("node")).first()[0], [level]
    outer = lambda column, pick: F.array(*[pick(F.get(column, F.lit(i))) for i in range(size)]).alias(column)
    while top:
        top >>= FANOUT_BITS
        level = level.groupBy(F.shiftright("node", FANOUT_BITS).alias("node")).agg(outer("low", F.min), outer("high", F.max))
        levels.append(level)
    pairs = levels.pop().select(F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels):
        left, right = (level.withColumn("parent", F.shiftright("node", FANOUT_BITS)).alias(side) for side in "lr")
        pairs = (pairs.join(left, F.col("a") == F.col("l.parent")).join(right, F.col("b") == F.col("r.parent"))
                 .where((F.col("l.node") <= F.col("r.node")) & (box_gap("l", "r") <= reach ** 2))
                 .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))
    return pairs


class Forest:
    """Groups of linked rows; each row points to a lesser one of its group or, at the root, to itself."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            low, high = np.minimum(self.root[left], self.root[right]), np.maximum(self.root[left], self.root[right])
            apart = low < high
            left, right = left[apart], right[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def join_blocks(units: np.ndarray, leading: np.ndarray, copies: np.ndarray, second: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows before ``second`` and those from it on, or among all rows if ``second`` is 0.

    Returns each row's number of linked vectors, copies counted, and its root in a spanning forest of the links.
    """
    counts, forest = np.zeros(len(units), np.int64), Forest(len(units))
    reach = 2 - 2 * min_cosine + SLACK

    def meet(a: int, b: int, c: int, d: int) -> None:
        left, right = leading[a:b], leading[c:d]
        gaps = np.maximum(np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0)), 0)
        if (gaps * gaps).sum() > reach:
            return
        if b - a > RUN_ROWS or d - c > RUN_ROWS:
            if (a, b) == (c, d):
                middle = (a + b) // 2
                meet(a, middle, a, middle), meet(a, middle, middle, b), meet(middle, b, middle, b)
            elif b - a >= d - c:
                meet(a, (a + b) // 2, c, d), meet((a + b) // 2, b, c, d)
            else:
                meet(a, b, c, (c + d) // 2), meet(a, b, (c + d) // 2, d)
            return
        linked = units[a:b] @ units[c:d].T >= min_cosine
        if a == c:
            np.fill_diagonal(linked, False)
        rows, columns = np.nonzero(linked)
        if not len(rows):
            return
        if a != c:
            counts[c:d] += copies[a:b] @ linked
        counts[a:b] += linked @ copies[c:d]
        forest.link(rows + a, columns + c)

    meet(0, second or len(units), second, len(units))
    return counts, forest.root


def block_links(ordered: DataFrame, pairs: DataFrame, size: int, min_cosine: float) -> DataFrame:
    """``(place, links, other)`` per vector and task: links found there, and the root of the vector's group."""
    sides = pairs.select("a", "b", F.explode(F.when(F.col("a") == F.col("b"), F.array("a")).otherwise(F.array("a", "b"))).alias("block"))
    members = ordered.select("block", "place", "embedding", "leading", "copies").join(sides, "block")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        part = table.to_batches()[0]
        second = int(np.searchsorted(part.column("block").to_numpy(), part.column("b")[0].as_py()))
        leading = part.column("leading").flatten().to_numpy().reshape(part.num_rows, -1)
        counts, root = join_blocks(unit_rows(matrix(part.column("embedding"), size)), leading, part.column("copies").to_numpy(), second, min_cosine)
        place, found = part.column("place").to_numpy(), counts > 0
        return pa.table({"place": place[found], "links": counts[found], "other": place[root[found]]})

    return members.groupBy("a", "b").applyInArrow(run, "place long, links long, other long")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding)``.

    Rows link when their cosine, in double precision, is ``min_cosine`` (above 0) or more.  ``n_links`` counts the other
    rows that a row links with, copies and repeated rows included.  ``component_id`` is the least vec_id reachable by
    links, the row's own included, and ``kept`` tells whether it is the row's own.  Null and zero vectors and those with
    null or non-finite entries link with nothing.  Of two vectors, the shorter counts as padded with zeros.  A null
    vec_id is linked as any other, but names no component and is never kept.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    distinct = comparable(vectors).groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")).checkpoint()
    size = distinct.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    reach = math.sqrt(2 - 2 * min_cosine)
    ordered = in_grid_order(distinct, principal_axes(distinct, size), reach)
    links = block_links(ordered, near_blocks(ordered, min(LEADING, size), reach + SLACK), size, min_cosine).checkpoint()

    groups = connected_components(links.select(F.col("place").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "place")
    counts = links.groupBy("place").agg(F.sum("links").alias("links"))
    named = ordered.select("place", "embedding", "copies", "first").join(counts, "place", "left").join(groups, "place", "left")
    named = named.withColumn("component", F.coalesce("component", "place"))
    heads = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(heads, "component").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (vectors.join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-equal vectors over the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
