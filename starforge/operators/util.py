"""Small helpers shared by operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def order_columns(order: Sequence) -> list[Column]:
    """Turn names or Columns into Columns."""
    return [F.col(item) if isinstance(item, str) else item for item in order]


def anti_join_null_safe(left, right, key):
    """Rows of ``left`` whose key has no equal in ``right``; null key parts compare equal."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        piece = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = piece if cond is None else cond & piece
    return left.join(renamed, cond, "left_anti")


def read_if_written(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent Spark jobs at once, so that the last tasks of one do not leave the other cores idle."""
    with ThreadPoolExecutor(len(jobs)) as threads:
        for done in [threads.submit(inheritable_thread_target(spark)(job)) for job in jobs]:
            done.result()
