"""Writers: files, partitioned layouts, catalog loads and versioned tables."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.util import read_if_written

# Text written for a null field, so that nulls and empty strings stay apart.
CSV_NULL = "\\N"
VERSIONS_DDL = "number BIGINT, path STRING"
# Rows of small partitions that a task reads before it passes them on.
READ_ROWS = 10_000


def write_csv(df: DataFrame, path: str, quote_all: bool = False, mode: str = "overwrite",
              null_value: str = CSV_NULL, sep: str = ",") -> str:
    """Headed CSV; quotes inside fields are escaped by doubling them.

    Leading and trailing blanks are kept (Spark trims them by default) and a null
    is written as ``null_value``, so a read with the same settings gives back
    exactly what was written.  Where that is a backslash code, a text that starts
    with a backslash gets a second one, which ``scan_csv`` takes off again.
    """
    if null_value.startswith("\\"):
        df = df.select(*[F.when(F.startswith(name, F.lit("\\")), F.concat(F.lit("\\"), name)).otherwise(F.col(name)).alias(name)
                         if kind == "string" else F.col(name) for name, kind in df.dtypes])
    (df.write.mode(mode)
       .option("header", True).option("quoteAll", quote_all)
       .option("escape", '"').option("encoding", "UTF-8").option("nullValue", null_value).option("sep", sep)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, split_large: bool = False) -> str:
    """Parquet partitioned by ``by``.

    Without ``split_large`` one task writes each directory, which suits very many small ones.  With it, adaptive
    execution splits the rows of a large directory over tasks by size and merges small ones.  With ``dynamic``
    only the partitions present in ``df`` are replaced.
    """
    if split_large:
        laid_out = df.hint("rebalance", *by)
    else:
        # An explicit partition count keeps adaptive execution from merging the
        # writers of many small directories into one task.
        laid_out = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *by)
    writer = laid_out.write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def _mounted(path: str) -> str | None:
    """``path`` as a folder of a mounted disk, or None where it lies in another store."""
    url = urlsplit(path)
    return path if not url.scheme else unquote(url.path) if url.scheme == "file" else None


def _folder(names: Sequence[str], values: Sequence) -> str:
    """The folder of one partition, named as Spark names it."""
    texts = ["__HIVE_DEFAULT_PARTITION__" if v is None or v == "" else
             re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(v)) for v in values]
    return "/".join(f"{name}={text}" for name, text in zip(names, texts))


def _runs(batches: Iterator[pa.RecordBatch], by: Sequence[str]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Each stretch of rows with equal ``by``, with its folder and without those columns."""
    for batch in batches:
        keys, rest, start = zip(*[batch.column(c).to_pylist() for c in by]), batch.drop_columns(list(by)), 0
        for key, rows in groupby(keys):
            size = sum(1 for _ in rows)
            yield _folder(by, key), rest.slice(start, size)
            start += size


def write_small_partitions(df: DataFrame, path: str, by: Sequence[str]) -> str:
    """Replace ``path`` by Parquet partitioned by integer or text columns ``by``, for very many partitions of a few rows.

    Hadoop's file system for mounted disks starts several processes for each file it creates, which takes far
    longer than writing a few rows.  There, tasks write their files themselves, each under its final name only
    once it is whole, so a repeated task replaces its files by their equals.  Other stores get Spark's writer.
    """
    root = _mounted(path)
    if root is None:
        return write_partitioned(df, path, by)
    # Removes an earlier output and leaves an empty folder.
    (df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
       .partitionBy(*by).parquet(path))
    by = list(by)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, unfinished_name, files = f"part-{TaskContext.get().partitionId():05d}.parquet", f".{uuid.uuid4().hex}", 0
        for folder, runs in groupby(_runs(batches, by), itemgetter(0)):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            unfinished = f"{root}/{folder}/{unfinished_name}"
            _, first = next(runs)
            # For a few rows, dictionaries, statistics and compression cost more than they save.
            with (pa.OSFile(unfinished, "wb") as file,
                  pq.ParquetWriter(file, first.schema, use_dictionary=False, write_statistics=False, compression="none",
                                   store_schema=False) as out):
                out.write_batch(first)
                for _, more in runs:
                    out.write_batch(more)
            os.replace(unfinished, f"{root}/{folder}/{name}")
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    laid_out = df.repartition(parts, *by).sortWithinPartitions(*by)
    laid_out.mapInArrow(write, "files BIGINT").write.format("noop").mode("overwrite").save()
    return path


def _inside(folder: str, root: str) -> list[str]:
    """The files and folders in ``folder``, relative to ``root``, without hidden ones."""
    return [f"{folder}/{e.name}" for e in os.scandir(f"{root}/{folder}") if not e.name.startswith((".", "_"))]


def _partition_folders(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """The folders ``depth`` levels below ``root``, dealt out over tasks.  Tasks list them, too: there may be millions."""
    def subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(_inside(folder, root), pa.string())], ["folder"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    folders = spark.range(1).select(F.lit("").alias("folder"))
    for _ in range(depth):
        folders = folders.mapInArrow(subfolders, "folder STRING").repartition(parts)
    return folders


def _partition_rows(folders: Iterable[str], root: str, by: Sequence[str], rest: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The rows of many small partitions, gathered into larger batches, with the partition columns ``by`` as text."""
    def gathered() -> list[pa.RecordBatch]:
        texts = [pa.array(column, pa.string()) for column in zip(*keys)]
        return pa.table([*texts, *pa.Table.from_batches(held).columns], names=[*by, *rest]).combine_chunks().to_batches()

    held, keys = [], []
    for folder in folders:
        texts = [unquote(part.split("=", 1)[1]) for part in folder.split("/")[1:]]
        key = [None if text == "__HIVE_DEFAULT_PARTITION__" else text for text in texts]
        for file in _inside(folder, root):
            # For a few rows, threads and reading ahead cost more than the reading itself.
            with pa.OSFile(f"{root}/{file}") as source, pq.ParquetFile(source, pre_buffer=False) as written:
                for batch in written.iter_batches(batch_size=READ_ROWS, columns=rest, use_threads=False):
                    held.append(batch)
                    keys += [key] * batch.num_rows
                    if len(keys) >= READ_ROWS:
                        yield from gathered()
                        held, keys = [], []
    if keys:
        yield from gathered()


def read_small_partitions(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str]) -> DataFrame:
    """The table that ``write_small_partitions`` left at ``path``."""
    root = _mounted(path)
    if root is None:
        return spark.read.schema(schema).parquet(path).select(schema.names)
    rest = [f.name for f in schema if f.name not in by]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_rows((f for batch in batches for f in batch.column(0).to_pylist()), root, by, rest)

    kinds = {f.name: f.dataType for f in schema}
    texts = T.StructType([*(T.StructField(c, T.StringType()) for c in by), *(T.StructField(c, kinds[c]) for c in rest)])
    return (_partition_folders(spark, root, len(by)).mapInArrow(rows, texts)
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]))


def count_small_partitions(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str]) -> DataFrame:
    """One row with the ``row_count`` of the table at ``path``, read from the footer of each of its files."""
    root = _mounted(path)
    if root is None:
        return spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sum(pq.read_metadata(f"{root}/{file}").num_rows for folder in batch.column(0).to_pylist()
                       for file in _inside(folder, root))
            yield pa.RecordBatch.from_pydict({"rows": [rows]})

    return (_partition_folders(spark, root, len(by)).mapInArrow(counted, "rows BIGINT")
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count")))


def write_keyed_table(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str],
                      mode: str = "overwrite") -> str:
    """Lay a table out by its key: range-partitioned and sorted on (partition key,
    clustering keys), so the files are ordered by key and a key lookup reads only
    the row groups whose statistics cover it.  Including the clustering keys in the
    ranges lets one hot partition key spread over several files."""
    key = [F.col(c) for c in (*partition_key, *clustering)]
    laid_out = df.repartitionByRange(*key).sortWithinPartitions(*key)
    laid_out.write.mode(mode).parquet(path)
    return path


def reset_tables(spark: SparkSession, database: str, specs: dict[str, str], location: str) -> None:
    """Drop and recreate a database's tables from DDL column lists, at explicit locations.

    The database itself is created under ``location`` too, so nothing is written to
    the process's working directory.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/_database'")
    for name, ddl in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet "
                  f"LOCATION '{location}/{name}/{uuid.uuid4().hex}'")


def load_append(df: DataFrame, table: str) -> None:
    """Append a query result to a catalog table, matching columns by position."""
    df.write.insertInto(table)


def load_replace(df: DataFrame, table: str) -> None:
    """Replace every row of a catalog table; its definition stays."""
    df.write.insertInto(table, overwrite=True)


def publish_version(spark: SparkSession, root: str, version: str) -> str:
    """Point readers of ``root`` at the complete output in the folder ``version``, which replaces the one before.

    Each version adds a numbered pointer after its data, and none is ever changed, so a
    reader always finds a complete version: the one of the greatest number.
    """
    last = read_if_written(spark, f"{root}/_versions", VERSIONS_DDL).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, version)], VERSIONS_DDL).coalesce(1).write.mode("append").parquet(f"{root}/_versions")
    return version


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root`` and then point readers at it."""
    version = f"{root}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    return publish_version(df.sparkSession, root, version)


def current_version(spark: SparkSession, root: str) -> str:
    """The folder that ``root``'s latest pointer names."""
    return spark.read.schema(VERSIONS_DDL).parquet(f"{root}/_versions").agg(F.max_by("path", "number")).first()[0]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, root))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
               batch_size: int = 10000, partitions: int | None = None) -> None:
    """Load a table into a relational database over JDBC.

    Each task opens its own connection and inserts its rows in batches;
    ``partitions`` bounds the number of concurrent connections.
    """
    src = df.coalesce(partitions) if partitions else df
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    src.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              key: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read a table back over JDBC, split into ``partitions`` ranges of a numeric ``key``."""
    if key is not None and lower is not None and upper is not None and partitions > 1:
        return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
