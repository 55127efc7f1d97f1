"""Read the music sources as they arrive: daily JSON-lines log files and one JSON
file per song, each with its declared schema and its source file recorded.

The results have the columns of the ``play_log`` and ``song_catalog`` tables, so
every music job runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.files import scan_json_lines, scan_json_tree
from starforge.operators.sinks import publish_version
from starforge.session import fresh_dir, job_dir
from starforge.sources.staging import stage_json_tree
from starforge.specs import PLAY_LOG_DDL, SONG_CATALOG_DDL
from starforge.streaming.ingest import LOG_FILE_PATTERN

STAGED_LOGS = "staged_log_files"
STAGED_LOG_DDL = (
    "artist STRING, auth STRING, first_name STRING, gender STRING, item_in_session INT, last_name STRING, "
    "length DECIMAL(20,10), level STRING, location STRING, method STRING, page STRING, registration BIGINT, "
    "session_id BIGINT, song STRING, status INT, start_time BIGINT, user_agent STRING, user_id INT"
)
# Where a log line keeps the columns whose names differ.
LOG_PATHS = {"first_name": "$.firstName", "item_in_session": "$.itemInSession", "last_name": "$.lastName", "session_id": "$.sessionId",
             "user_agent": "$.userAgent", "user_id": "$.userId", "start_time": "$.ts"}

# The song-file part of a source path, e.g. 'song_data/A/B/C/TRABC.json'.
SONG_FILE_PATTERN = r"(song_data/.*\.json)$"


def play_log_from_files(spark: SparkSession, root: str, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Every ``*.json`` log file below ``root``, with ``file_name`` cut from its path."""
    df = (spark.read.schema(PLAY_LOG_DDL).option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
          .json(root))
    return df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))


def song_catalog_from_files(spark: SparkSession, root: str, pattern: str = SONG_FILE_PATTERN) -> DataFrame:
    """Every song file below ``root`` (one JSON record each), with ``file_path`` cut from its path."""
    df = scan_json_tree(spark, root, SONG_CATALOG_DDL, with_file="__path")
    return df.withColumn("file_path", F.regexp_extract("__path", pattern, 1)).drop("__path")


def play_log_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Only the files of one month, by scanning just that directory (``log_data/YYYY/MM``)."""
    folder = f"{root.rstrip('/')}/log_data/{year:04d}/{month:02d}"
    df = scan_json_lines(spark, folder, PLAY_LOG_DDL, with_file="__path")
    return df.withColumn("file_name", F.regexp_extract("__path", LOG_FILE_PATTERN, 1)).drop("__path")


def stage_log_files(spark: SparkSession, root: str, paths: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the typed events table and its quarantine by the lines of all log files below ``root``.

    ``paths`` maps table columns to JSON paths (default ``LOG_PATHS``).  Returns the staged rows and the unreadable
    lines with their file names.
    """
    out = fresh_dir(spark, STAGED_LOGS)
    tables = stage_json_tree(spark, root, out, LOG_PATHS if paths is None else paths, STAGED_LOG_DDL)
    publish_version(spark, job_dir(spark, STAGED_LOGS), out)
    return tables
