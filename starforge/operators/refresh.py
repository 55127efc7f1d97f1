"""Tables whose slices, such as days, are replaced one at a time without touching the others.

Every refresh writes its rows into a folder of its own and then adds one row to the table's log: the refresh number
and the slice it replaces, or none for all.  Readers take each slice from the last refresh that covers it.  Nothing
written is changed, so a failed refresh shows no rows, and a repeated one only replaces its equals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.util import read_if_written


def _log(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_if_written(spark, f"{root}/_refreshes", f"number BIGINT, whole BOOLEAN, slice {kind}")


def refresh_table(df: DataFrame, root: str, column: str, whole: bool = True, value=None) -> None:
    """Replace the whole table at ``root`` by ``df``, or with ``whole=False`` only the rows whose ``column`` is ``value``.

    ``df`` must hold no rows of other slices then; without rows the slice ends up empty.
    """
    spark, kind = df.sparkSession, df.schema[column].dataType.simpleString()
    number = (_log(spark, root, kind).agg(F.max("number")).first()[0] or 0) + 1
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(f"{root}/data/refresh={number}")
    entry = spark.createDataFrame([(number, whole, None if whole else value)], f"number BIGINT, whole BOOLEAN, slice {kind}")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_refreshes")


def read_refreshed(spark: SparkSession, root: str, schema, column: str) -> DataFrame:
    """The current rows of a table written by ``refresh_table``, with ``schema``."""
    log = _log(spark, root, schema[column].dataType.simpleString())
    last_whole = log.where("whole").agg(F.max("number")).first()[0] or 0
    later = log.where(~F.col("whole") & (F.col("number") > last_whole)).groupBy("slice").agg(F.max("number").alias("__number"))
    rows = spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}, refresh BIGINT").parquet(f"{root}/data")
    current = rows.where(F.col("refresh") >= last_whole).join(later, F.col(column).eqNullSafe(F.col("slice")), "left")
    return current.where(F.col("refresh") == F.coalesce("__number", F.lit(last_whole))).select(schema.names)
