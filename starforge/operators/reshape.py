"""Reshaping: melts, flag collapse, pivots, cell patches and reproducible samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "variable",
            value: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(values), name, value)


def collapse_flags(df: DataFrame, columns: Sequence[str], out: str, drop: bool = True) -> DataFrame:
    """The greatest of several flag columns in string order, without a shuffle.

    Equals melting the columns, sorting and keeping the last value per row.
    """
    result = df.withColumn(out, F.greatest(*[F.col(c) for c in columns]))
    return result.drop(*columns) if drop else result


def pivot_categories(df: DataFrame, keys: Sequence[str], category: str, value: str,
                     names: dict[str, str]) -> DataFrame:
    """One column per listed category value (``names`` maps value -> output column);
    an absent category gives null.  Listing the values avoids a pass to discover them."""
    wide = df.groupBy(*keys).pivot(category, list(names)).agg(F.max(value))
    return wide.select(*keys, *[F.col(f"`{v}`").alias(n) for v, n in names.items()])


def patch_cells(df: DataFrame, key: str, corrections: DataFrame) -> DataFrame:
    """Overwrite single cells from (key, column, value, seq) corrections.

    ``value`` is text and is cast to the column's type; for a cell corrected twice
    the greatest ``seq`` wins.  Corrections are folded into one map per key and
    joined once; keys without corrections pass through unchanged.
    """
    latest = corrections.groupBy(key, "column").agg(F.max_by("value", "seq").alias("value"))
    per_key = latest.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("__fix"))
    joined = df.join(per_key, key, "left")
    out = []
    for field in df.schema.fields:
        c = field.name
        if c == key:
            out.append(F.col(c))
            continue
        fixed = F.col("__fix")[c].try_cast(field.dataType) if field.dataType.simpleString() != "string" \
            else F.col("__fix")[c]
        has_fix = F.coalesce(F.map_contains_key(F.col("__fix"), F.lit(c)), F.lit(False))
        out.append(F.when(has_fix, fixed).otherwise(F.col(c)).alias(c))
    return joined.select(*out)


def sample_rows(df: DataFrame, key: str, n: int, seed: str = "42") -> DataFrame:
    """The ``n`` rows with the smallest MD5 of (key text + seed): reproducible anywhere.

    Runs as a per-partition top-n followed by one small merge.
    """
    digest = F.md5(F.concat(F.col(key).cast("string"), F.lit(seed)))
    return df.withColumn("__digest", digest).orderBy("__digest").limit(n).drop("__digest")
