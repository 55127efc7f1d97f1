"""Readers for raw text formats, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.specs import schema_of


def scan_csv(spark: SparkSession, path: str | list[str], ddl: str, sep: str = ",", multiline: bool = False,
             header: bool = True, null_value: str | None = None) -> DataFrame:
    """Headed delimited text.  Quotes inside fields are doubled; ``multiline`` allows
    quoted line breaks (such files are read whole, one task per file).  Blanks
    around values are kept.  With ``null_value`` only that text reads as null and
    an empty field stays an empty string.  Where it is a backslash code like ``\\N``,
    two backslashes at the start of a text stand for one."""
    reader = (spark.read.schema(schema_of(ddl))
              .option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline).option("mode", "PERMISSIVE").option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    if null_value is None or not null_value.startswith("\\"):
        return df
    return df.select(*[F.when(F.startswith(name, F.lit("\\\\")), F.substring(name, 2, 1 << 30)).otherwise(F.col(name)).alias(name)
                       if kind == "string" else F.col(name) for name, kind in df.dtypes])


def scan_tsv(spark: SparkSession, path: str | list[str], ddl: str, null_value: str | None = None) -> DataFrame:
    return scan_csv(spark, path, ddl, sep="\t", null_value=null_value)


def scan_json_lines(spark: SparkSession, path: str | list[str], ddl: str, with_file: str | None = None) -> DataFrame:
    """One JSON object per line; fields absent from ``ddl`` are ignored.  ``with_file``
    names a column to receive each row's source file path."""
    df = spark.read.schema(schema_of(ddl)).option("mode", "PERMISSIVE").json(path)
    if with_file:
        df = df.withColumn(with_file, F.col("_metadata.file_path"))
    return df


def scan_json_tree(spark: SparkSession, root: str, ddl: str, pattern: str = "*.json",
                   with_file: str | None = "file_path") -> DataFrame:
    """Every matching JSON file below ``root``, however deep, one record per file or line."""
    df = (spark.read.schema(schema_of(ddl)).option("recursiveFileLookup", True)
          .option("pathGlobFilter", pattern).json(root))
    if with_file:
        df = df.withColumn(with_file, F.col("_metadata.file_path"))
    return df


def scan_parquet(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema_of(ddl)) if ddl else spark.read
    return reader.parquet(path)


def stage_period(spark: SparkSession, root: str, ddl: str, year: int, month: int,
                 template: str = "{root}/{year:04d}/{month:02d}") -> DataFrame:
    """Scan only one year/month directory of a bare ``yyyy/MM`` log layout."""
    return scan_json_lines(spark, template.format(root=root.rstrip("/"), year=year, month=month), ddl,
                           with_file="file_name")
