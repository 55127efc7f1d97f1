"""Data-quality checks.  Each returns a DataFrame of results; raising is a thin layer on top."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row_count) for each named table, one aggregate per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")
                   for name, df in tables.items()])


def checked_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_counts``, computed once and held; fails with ``ValueError`` when a table is empty."""
    counts = table_counts(tables)
    held = counts.sparkSession.createDataFrame(counts.collect(), counts.schema)
    raise_on_empty(held)
    return held


def raise_on_empty(counts: DataFrame) -> None:
    """Fail with ``ValueError`` naming an empty table.  Reads one small row set."""
    empty = counts.where(F.col("row_count") == 0).select("table").limit(1).collect()
    if empty:
        raise ValueError(f"data quality check failed: table {empty[0][0]} has no rows")


def check_key_present(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows and rows with a null key part, in one pass; passed when rows > 0 and no null keys."""
    null_key = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    return (df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(null_key).alias("null_keys"))
              .withColumn("passed", (F.col("row_count") > 0) & (F.col("null_keys") == 0)))


def check_group_size(df: DataFrame, keys: Sequence[str], limit: int = 1, count_name: str = "row_count",
                     drop_null_keys: bool = False) -> DataFrame:
    """Groups with more than ``limit`` rows (a duplicate check when ``limit`` is 1)."""
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return (src.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
               .where(F.col(count_name) > limit))


def check_rule(df: DataFrame, predicate: Column) -> DataFrame:
    """How many rows satisfy ``predicate``; a null outcome counts as failing."""
    return (df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("matching"))
              .withColumn("failing", F.col("total") - F.col("matching")))


def check_exclusive_flags(df: DataFrame, key: str, columns: Sequence[str], sentinel: str = "None",
                          limit: int = 1) -> DataFrame:
    """Rows where more than ``limit`` of ``columns`` hold a value other than ``sentinel`` (null is the sentinel)."""
    set_count = sum((F.coalesce(F.col(c), F.lit(sentinel)) != sentinel).cast("int") for c in columns)
    return (df.select(key, set_count.cast("int").alias("stage_count"))
              .where(F.col("stage_count") > limit))


def reconcile_counts(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Full outer join of two (key, count) tables with their difference; a missing side counts 0."""
    b = before.withColumnRenamed("count", "before_count")
    a = after.withColumnRenamed("count", "after_count")
    joined = b.join(a, key, "full_outer").na.fill(0, ["before_count", "after_count"])
    return joined.withColumn("difference", F.col("before_count") - F.col("after_count"))


def _over_width(df: DataFrame, max_bytes: int) -> Column:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return F.lit(False)
    flags = [F.coalesce(F.octet_length(F.col(c)) > max_bytes, F.lit(False)) for c in strings]
    return F.greatest(*flags) if len(flags) > 1 else flags[0]


def check_constraints(tables: dict[str, tuple[DataFrame, Sequence[str]]], max_bytes: int = 256) -> DataFrame:
    """Per table: rows with a null key, rows beyond the first per repeated key, rows with
    text over ``max_bytes`` UTF-8 bytes.

    One grouped pass per table: rows are counted per key value (null keys form
    their own groups) with map-side partial counts, then the small per-key table
    is summed.
    """
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"),
                                       F.count_if(_over_width(df, max_bytes)).alias("__wide"))
        null_key = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
        summary = per_key.agg(
            F.coalesce(F.sum(F.when(null_key, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(~null_key, F.col("__n") - 1)), F.lit(0)).cast("bigint").alias("duplicate_keys"),
            F.coalesce(F.sum("__wide"), F.lit(0)).cast("bigint").alias("over_width"))
        parts.append(summary.select(F.lit(name).alias("table"), "null_keys", "duplicate_keys", "over_width"))
    out = _union(parts)
    return out.withColumn("passed", (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)
                          & (F.col("over_width") == 0))


def check_references(facts: DataFrame, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Values of ``fact_col`` with no row in the dimension, counted per value; nulls are not checked."""
    present = facts.where(F.col(fact_col).isNotNull())
    orphans = present.join(dim.select(F.col(dim_col).alias(fact_col)).distinct(), fact_col, "left_anti")
    return orphans.groupBy(fact_col).agg(F.count(F.lit(1)).alias("record_count"))
