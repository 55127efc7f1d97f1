"""Runnable keyed-table jobs over the raw tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.sinks import CSV_NULL, write_csv, write_keyed_table
from starforge.plans.keyed import tables as K
from starforge.session import ensure_utc, fresh_dir
from starforge.sources.files import scan_csv
from starforge.sources.tables import read_table

# Files before this name are the loaded table of the upsert example; later files the batch.
SPLIT_FILE = "log_data/2018/11/2018-11-16"


def _log(spark, tables_dir):
    ensure_utc(spark)
    return read_table(spark, tables_dir, "play_log")


def consolidate_event_files(log: DataFrame, out: str) -> DataFrame:
    """Write the consolidated events as fully quoted CSV and read them back with the same schema."""
    write_csv(K.consolidate_events(log), out, quote_all=True)
    return scan_csv(log.sparkSession, out, K.CONSOLIDATED_DDL, multiline=True, null_value=CSV_NULL)


def keyed_tables_build(log: DataFrame, root: str, database: str = "keyed") -> DataFrame:
    """Drop, rebuild and lay out the three keyed tables; return each table's row count."""
    spark = log.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_database'")
    counts = []
    for table, build in K.KEYED_BUILDERS.items():
        path = f"{root}/{table.name}"
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table.name}`")
        write_keyed_table(build(log), path, table.partition_key, table.clustering)
        spark.sql(f"CREATE TABLE `{database}`.`{table.name}` USING parquet LOCATION '{path}'")
        counts.append(spark.table(f"`{database}`.`{table.name}`").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table.name).alias("table"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def consolidate_event_files_job(spark, tables_dir):
    """Lines with an artist written as fully quoted CSV and read back."""
    return consolidate_event_files(_log(spark, tables_dir), fresh_dir(spark, "consolidate_event_files"))


def keyed_tables_build_job(spark, tables_dir):
    """The three key-laid-out session tables and their row counts."""
    return keyed_tables_build(_log(spark, tables_dir), fresh_dir(spark, "keyed_tables_build"))


def session_item_lookup_job(spark, tables_dir):
    """Artist, song and length at the first logged line's session and item."""
    log = _log(spark, tables_dir)
    probe = K.default_probe(log)
    return K.session_item_lookup(log, probe["session_id"], probe["item_in_session"])


def user_session_playlist_job(spark, tables_dir):
    """Songs of the first logged line's user and session, in item order."""
    log = _log(spark, tables_dir)
    probe = K.default_probe(log)
    return K.user_session_playlist(log, probe["user_id"], probe["session_id"])


def song_listeners_job(spark, tables_dir):
    """Every user who played the first logged line's song."""
    log = _log(spark, tables_dir)
    return K.song_listeners(log, K.default_probe(log)["title"])


def keyed_rows_upsert_job(spark, tables_dir):
    """Later files upserted into the session table of earlier ones; last write wins."""
    return K.keyed_rows_upsert(_log(spark, tables_dir), SPLIT_FILE)
