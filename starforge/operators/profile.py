"""Profiling aggregates.  Each computes all columns in a single pass over the data
and turns the one-row result into one row per column with ``explode`` (no join)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rows_per_column(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None, table: str | None = None) -> DataFrame:
    """(table, column, null_count) for every column; empty strings are not null."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(table).cast("string").alias("table"), F.lit(c).alias("column"),
                        F.col(f"n{i}").cast("bigint").alias("null_count")) for i, c in enumerate(columns)]
    out = _rows_per_column(agg, structs)
    return out if table is not None else out.drop("table")


def profile_columns(df: DataFrame) -> DataFrame:
    """(position, column, data_type, non_null, rows): each column's type and non-null count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"n{i}").cast("bigint").alias("non_null"), F.col("rows").cast("bigint").alias("rows"))
               for i, f in enumerate(fields)]
    return _rows_per_column(agg, structs)


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, count, mean, stddev, min, max) for numeric columns; stddev is the
    sample deviation and is null below two values."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    columns = list(columns or [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)])
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").cast("bigint").alias("count"),
                        F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    return _rows_per_column(agg, structs)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def count_by(df: DataFrame, keys: Sequence, where: Column | None = None, count_name: str = "count") -> DataFrame:
    src = df if where is None else df.where(where)
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def category_shares(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per value (null included) and each value's share of all rows.

    The share's denominator is a window over the grouped result, which has one
    row per category, so it never sees the raw rows.
    """
    grouped = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.withColumn("share", F.col(count_name) / F.sum(count_name).over(Window.partitionBy()))


def top_categories(df: DataFrame, column: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values, ties broken by the value ascending."""
    return (value_counts(df, column, count_name)
            .orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(k))


def pair_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """(pairs, correlation): Pearson correlation over complete pairs; null when fewer
    than two pairs or when either side is constant."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
    return both.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_samp(cx, cy), F.stddev_samp(cx) * F.stddev_samp(cy)).alias("correlation"))


def mean_of_means(df: DataFrame, inner_keys: Sequence[str], outer_keys: Sequence[str], measure: str,
                  out: str = "mean") -> DataFrame:
    """Mean per inner group, then the unweighted mean of those means per outer group."""
    inner = df.groupBy(*inner_keys).agg(F.avg(measure).alias("__inner"))
    return inner.groupBy(*outer_keys).agg(F.avg("__inner").alias(out))


def first_per_group(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row of ``columns`` per group: the one first in ``order``."""
    pick = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(pick.alias("__row")).select(*keys, *[F.col("__row")[c].alias(c) for c in columns])
