"""Incremental loads of the row-store dimensions: merge a batch into a loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.merge import insert_ignore, upsert_columns
from starforge.operators.sinks import read_current, write_version
from starforge.plans.music.common import plays, user_id_int
from starforge.plans.music.dimensions import PLAY_ORDER, dim_songs_first_seen, dim_users_first_name_last_level


def song_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows in the song table's types, with their arrival order."""
    return catalog.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                          F.col("duration").cast("decimal(20,10)").alias("duration"), "file_path")


def merge_songs(target: DataFrame, batch_catalog: DataFrame) -> DataFrame:
    """Insert-or-ignore songs: target rows stay, new ids take their first batch row."""
    return insert_ignore(target, song_rows(batch_catalog), ["song_id"], ["file_path"])


def user_play_rows(log: DataFrame) -> DataFrame:
    return (plays(log).withColumn("user_id", user_id_int()).where(F.col("user_id").isNotNull())
            .select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                    "gender", "level", *PLAY_ORDER))


def merge_users(target: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Insert new users; existing users only take the level of their last batch play."""
    return upsert_columns(target, user_play_rows(batch_log), ["user_id"], ["level"], PLAY_ORDER)


def songs_insert_ignore_merge(catalog: DataFrame, split_path: str, root: str) -> DataFrame:
    target = dim_songs_first_seen(catalog.where(F.col("file_path") < split_path))
    write_version(target, root)
    merged = merge_songs(read_current(catalog.sparkSession, root), catalog.where(F.col("file_path") >= split_path))
    write_version(merged, root)
    return read_current(catalog.sparkSession, root)


def users_level_upsert_merge(log: DataFrame, split_file: str, root: str) -> DataFrame:
    target = dim_users_first_name_last_level(log.where(F.col("file_name") < split_file))
    write_version(target, root)
    merged = merge_users(read_current(log.sparkSession, root), log.where(F.col("file_name") >= split_file))
    write_version(merged, root)
    return read_current(log.sparkSession, root)
