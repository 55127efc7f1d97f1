"""Stream raw log files into a staging table, each file exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.specs import PLAY_LOG_DDL, schema_of

# The daily-file part of a source path, e.g. 'log_data/2018/11/2018-11-01-events.json'.
LOG_FILE_PATTERN = r"(log_data/\d{4}/\d{2}/[^/]+?-events\.json)"


def file_name_of(pattern: str = LOG_FILE_PATTERN) -> Column:
    """The logical file name of each row, cut from the path it was read from."""
    return F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)


def log_file_stream(spark: SparkSession, source_root: str, ddl: str = PLAY_LOG_DDL,
                    max_files_per_trigger: int | None = None, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """JSON-lines log files below ``source_root``, plain or compressed with gzip, as a stream with an explicit schema
    and each row's ``file_name``, without ``.gz``.  New files, late ones included, join the stream when they appear."""
    reader = (spark.readStream.schema(schema_of(ddl)).option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.json{,.gz}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source_root).withColumn("file_name", file_name_of(pattern))


def ingest_new_files(spark: SparkSession, source_root: str, table_path: str, checkpoint: str,
                     ddl: str = PLAY_LOG_DDL) -> None:
    """Append every not-yet-staged file below ``source_root`` to the Parquet table at
    ``table_path`` and stop.  Progress lives in ``checkpoint`` and the sink's own
    commit log, so a rerun or a restart after a failure stages each file exactly once."""
    query = (log_file_stream(spark, source_root, ddl).writeStream.format("parquet")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
