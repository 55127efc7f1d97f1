"""Cut a table into ranges of one integer column, so that neighbours by value share a range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_edges(frame: DataFrame, column: str, ranges: int) -> list[int]:
    """Ascending values of ``column``, each the greatest of its range, for about equal counts.

    The values come from the data; the last is the column's maximum.  An empty column has no edges.
    """
    shares = [i / ranges for i in range(1, ranges)]
    row = frame.agg(F.percentile_approx(column, shares or [0.5], max(10_000, 20 * ranges)).alias("inner"),
                    F.max(column).alias("top")).first()
    return [] if row["top"] is None else sorted({*(row["inner"] if shares else []), row["top"]})


def range_of(column: str, edges: list[int]) -> Column:
    """Index of the range that holds a value, by binary search over the edges; null counts as the last range."""
    if len(edges) < 2:
        return F.lit(0).cast("int")
    steps = [1 << i for i in range(len(edges).bit_length() - 1, -1, -1)]
    known = F.lit(edges)

    def step(found: Column, width: Column) -> Column:
        inside = (found + width < len(edges)) & (F.get(known, found + width - 1) < F.col(column))
        return F.when(inside, found + width).otherwise(found)

    return F.when(F.col(column).isNull(), F.lit(len(edges) - 1)).otherwise(
        F.aggregate(F.lit(steps), F.lit(0), step)).cast("int")
