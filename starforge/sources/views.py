"""Written tables under names, for SQL text with parameters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREVIEW_ROWS = 5


def publish_tables(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make the Parquet tables ``<folder>/<name>`` available to the session's SQL under their names."""
    for name in names:
        spark.read.parquet(f"{folder}/{name}").createOrReplaceTempView(name)


def answer_sql(spark: SparkSession, text: str, parameters: dict | None = None) -> DataFrame:
    """The result of any SELECT text.  ``parameters`` gives the values of its ``:name`` marks; a value is never read as SQL."""
    return spark.sql(text, args=parameters or {})


def preview_tables(spark: SparkSession, names: list[str], rows: int = PREVIEW_ROWS) -> DataFrame:
    """``(table, row)``: up to ``rows`` rows of each named table as JSON text, for a first look at tables of any columns."""
    looks = [spark.table(name).limit(rows).select(F.lit(name).alias("table"), F.to_json(F.struct("*")).alias("row")) for name in names]
    return reduce(DataFrame.union, looks)
