"""Typed staging: map source fields to target columns by name and coerce types."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import truncate_utf8

# With both tables open at once, a task need not sort its lines, which would spill those of a large file.
CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _norm(name: str) -> str:
    return re.sub(r"[_\s-]", "", name).lower()


def stage_by_name(df: DataFrame, target_ddl: str, paths: dict[str, str] | None = None,
                  max_bytes: int | None = 256) -> DataFrame:
    """Select ``df`` into the target schema, matching names without regard to case or underscores.

    ``paths`` maps a target column to a source field whose name differs (for example
    ``start_time`` fed by ``ts``).  Unmatched targets are null.  Values are converted
    with ``try_cast`` (so '' becomes null for numbers) and text is cut to the
    longest whole-character prefix within ``max_bytes`` UTF-8 bytes.
    """
    paths = paths or {}
    by_norm = {}
    for c in df.columns:
        by_norm.setdefault(_norm(c), c)
    out = []
    for field in T.StructType.fromDDL(target_ddl).fields:
        source = paths.get(field.name) or by_norm.get(_norm(field.name))
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(source)
        if isinstance(field.dataType, T.StringType):
            value = value.cast("string")
            if max_bytes:
                value = truncate_utf8(value, max_bytes)
        else:
            value = value.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return df.select(*out)


def parse_documents(lines: DataFrame, paths: dict[str, str], target_ddl: str) -> DataFrame:
    """``lines (value, more)`` as typed rows, by a mapping from target column to case-sensitive JSON path.

    A column named in ``target_ddl`` but not in ``paths`` takes the top-level field of its own name.  Absent fields
    and values that do not fit their type are null, text is unchanged.  ``readable`` is false for a line that is no
    JSON object: its columns are null.  Other columns of ``lines`` are kept.
    """
    document = F.when(F.ltrim("value").startswith("{"), F.try_parse_json("value"))
    held = lines.withColumn("__document", document)
    fields = [F.try_variant_get("__document", paths.get(f.name, f"$.{f.name}"), f.dataType.simpleString()).alias(f.name)
              for f in T.StructType.fromDDL(target_ddl).fields]
    return held.select(*lines.columns, F.col("__document").isNotNull().alias("readable"), *fields)


def stage_json_tree(spark: SparkSession, root: str, out: str, paths: dict[str, str], target_ddl: str) -> tuple[DataFrame, DataFrame]:
    """Stage every line of every ``*.json`` file below ``root``, at any depth, and set unreadable lines aside.

    Files may be plain or compressed with gzip.  One pass over them writes both tables under ``out``, a folder not yet
    written, parted by readability.  Returns the staging table, with each line's ``file_name`` relative to ``root`` and
    without ``.gz``, and the quarantine table ``(file_name, line)``.  Blank lines are unreadable, too, so the rows of both
    equal all lines.
    """
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/")) + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json{,.gz}").text(root)
             .select("value", F.regexp_replace(F.substr(path, F.locate(base, path) + len(base)), r"\.gz$", "").alias("file_name")))
    parsed = parse_documents(lines, paths, target_ddl).withColumn("line", F.when(~F.col("readable"), F.col("value"))).drop("value")
    before = spark.conf.get(CONCURRENT_WRITERS)
    spark.conf.set(CONCURRENT_WRITERS, 2)
    try:
        parsed.write.partitionBy("readable").parquet(out)
    finally:
        spark.conf.set(CONCURRENT_WRITERS, before)
    written = spark.read.schema(parsed.schema).parquet(out)
    return (written.where("readable").select(*[f.name for f in T.StructType.fromDDL(target_ddl).fields], "file_name"),
            written.where("not readable").select("file_name", "line"))
