"""Read the raw tables of a dataset folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.specs import SOURCE_SCHEMAS, schema_of


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` read with the schema declared for it, never inferred."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    ddl = SOURCE_SCHEMAS.get(name)
    reader = spark.read.schema(schema_of(ddl)) if ddl else spark.read
    return reader.parquet(path)
