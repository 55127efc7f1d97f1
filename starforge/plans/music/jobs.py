"""Runnable music jobs: each takes a session and the folder holding the raw tables.

They read ``play_log`` and ``song_catalog`` with their declared schemas and
return the result DataFrame.  Jobs that write tables put them under the
session's work folder (see ``starforge.session.work_root``); a rerun replaces what
readers find under the job's name (see ``operators.sinks.current_version``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import ensure_utc, fresh_dir, job_dir
from starforge.sources.tables import read_table
from starforge.plans.music import activity as A
from starforge.plans.music import dimensions as D
from starforge.plans.music import facts as FX
from starforge.plans.music import loads as L
from starforge.plans.music import logs as LG
from starforge.plans.music import merges as M
from starforge.operators.sinks import (current_version, publish_version, read_small_partitions, write_parquet, write_partitioned,
                                      write_small_partitions)
from starforge.streaming.star_state import rowstore_load

# Files before this name form the target of the merge examples; later files the batch.
SPLIT_FILE = "log_data/2018/11/2018-11-16"
# Default parameters of the month refresh and scheduled run.
DEFAULT_YEAR, DEFAULT_MONTH = 2018, 11
DEFAULT_RUN_TIME = datetime(2018, 11, 30, 23, 0, 0)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "play_log"), read_table(spark, tables_dir, "song_catalog")


def _log(spark, tables_dir):
    ensure_utc(spark)
    return read_table(spark, tables_dir, "play_log")


def _catalog(spark, tables_dir):
    ensure_utc(spark)
    return read_table(spark, tables_dir, "song_catalog")


def _replace(df: DataFrame, name: str, partition_by=None, small: bool = False) -> DataFrame:
    """Write ``df`` as the job's output, which replaces that of earlier runs under ``job_dir``, and read it back.

    ``small`` stands for very many partitions of a few rows each.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    if small:
        write_small_partitions(df, path, partition_by)
    elif partition_by:
        write_partitioned(df, path, partition_by, split_large=True)
    else:
        write_parquet(df, path)
    publish_version(spark, job_dir(spark, name), path)
    if small:
        return read_small_partitions(spark, current_version(spark, job_dir(spark, name)), df.schema, partition_by)
    # Read back with the written schema, so partition values are not re-typed by inference.
    return spark.read.schema(df.schema).parquet(current_version(spark, job_dir(spark, name))).select(*df.columns)


# ---- lake dimensions and fact ------------------------------------------------

def dim_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct song tuples, written partitioned by year and artist_id."""
    return _replace(D.dim_songs(_catalog(spark, tables_dir)), "dim_songs",
                    ("year", "artist_id"), small=True)


def dim_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist fields from each artist's greatest song id, written as Parquet and read back."""
    return _replace(D.dim_artists(_catalog(spark, tables_dir)), "dim_artists")


def dim_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User attributes on each user's latest play, written as Parquet and read back."""
    return _replace(D.dim_users(_log(spark, tables_dir)), "dim_users")


def dim_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct play instants with calendar parts, written partitioned by year and month."""
    return _replace(D.dim_time(_log(spark, tables_dir)), "dim_time", ("year", "month"))


def fact_songplays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog-matched plays numbered densely, written partitioned by year and month."""
    log, catalog = _inputs(spark, tables_dir)
    return _replace(FX.fact_songplays(log, catalog), "fact_songplays", ("year", "month"))


def lake_music_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole lake load: five tables written as partitioned Parquet and counted back."""
    log, catalog = _inputs(spark, tables_dir)
    out = fresh_dir(spark, "lake_music_star")
    counts = L.lake_music_star(log, catalog, out)
    publish_version(spark, job_dir(spark, "lake_music_star"), out)
    return counts


def lake_month_refresh_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                           month: int = DEFAULT_MONTH) -> DataFrame:
    """Build the lake star, then rebuild one month of its time and songplays partitions."""
    log, catalog = _inputs(spark, tables_dir)
    out = fresh_dir(spark, "lake_month_refresh")
    L.lake_music_star(log, catalog, out).collect()
    return L.lake_month_refresh(log, catalog, out, year, month)


# ---- other load styles ---------------------------------------------------------

def dim_songs_first_seen_job(spark, tables_dir):
    """Songs as loaded with insert-or-ignore: the first catalog row of each song id wins."""
    return D.dim_songs_first_seen(_catalog(spark, tables_dir))


def dim_artists_first_seen_job(spark, tables_dir):
    """Artists as loaded with insert-or-ignore: the first catalog row of each artist id wins."""
    return D.dim_artists_first_seen(_catalog(spark, tables_dir))


def dim_artists_distinct_job(spark, tables_dir):
    """Every distinct artist tuple of the catalog."""
    return D.dim_artists_distinct(_catalog(spark, tables_dir))


def dim_users_first_name_last_level_job(spark, tables_dir):
    """Users with names from their first play and level from their last play."""
    return D.dim_users_first_name_last_level(_log(spark, tables_dir))


def dim_users_latest_event_job(spark, tables_dir):
    """Users at their latest event of any kind, kept when that event is a play."""
    return D.dim_users_latest_event(_log(spark, tables_dir))


def dim_users_by_level_job(spark, tables_dir):
    """Every distinct user tuple seen on plays (a level change gives another row)."""
    return D.dim_users_by_level(_log(spark, tables_dir))


def dim_time_all_events_job(spark, tables_dir):
    """Distinct whole-second times of all events with calendar parts."""
    return D.dim_time_all_events(_log(spark, tables_dir))


def dim_time_per_play_job(spark, tables_dir):
    """One time row per row of the hashed fact, not made distinct."""
    log, catalog = _inputs(spark, tables_dir)
    return D.dim_time_per_play(FX.fact_songplays_hashed(log, catalog))


def fact_songplays_lookup_job(spark, tables_dir):
    """One row per play line with ids from an exact title, artist and duration lookup."""
    log, catalog = _inputs(spark, tables_dir)
    return FX.fact_songplays_lookup(log, catalog)


def fact_songplays_hashed_job(spark, tables_dir):
    """Every play left-joined on whole-second duration, keyed by an MD5 of session and time."""
    log, catalog = _inputs(spark, tables_dir)
    return FX.fact_songplays_hashed(log, catalog)


def fact_hash_key_repeats_job(spark, tables_dir):
    """Hash keys of the scheduled fact that occur more than once."""
    log, catalog = _inputs(spark, tables_dir)
    return FX.fact_hash_key_repeats(FX.fact_songplays_hashed(log, catalog))


def songplay_ids_continued_job(spark, tables_dir):
    """Later files' plays numbered after the ids of the earlier files' plays."""
    log = _log(spark, tables_dir)
    p = log.where(F.col("page") == "NextSong")
    return FX.songplay_ids_continued(p.where(F.col("file_name") < SPLIT_FILE), p.where(F.col("file_name") >= SPLIT_FILE))


def play_time_text_job(spark, tables_dir):
    """Each play's time as a timestamp and as display text."""
    return FX.play_time_text(_log(spark, tables_dir))


def staged_events_by_name_job(spark, tables_dir):
    """Empty the staging table, load it by column name and read it back."""
    staged = L.staged_events_by_name(_log(spark, tables_dir))
    return _replace(staged, "staged_events_by_name")


def warehouse_music_star_job(spark, tables_dir):
    """The whole warehouse load: staging, star tables and their row counts."""
    log, catalog = _inputs(spark, tables_dir)
    return L.warehouse_music_star(log, catalog, fresh_dir(spark, "warehouse_music_star"))


def scheduled_music_load_job(spark, tables_dir, run_time: datetime = DEFAULT_RUN_TIME):
    """Reset the scheduled tables and perform one run for ``run_time``."""
    log, catalog = _inputs(spark, tables_dir)
    L.scheduled_reset(spark, fresh_dir(spark, "scheduled_music_load"))
    return L.scheduled_run(log, catalog, run_time)


def star_nonempty_check_job(spark, tables_dir):
    """Row counts of the five lake tables; fails when one is empty."""
    log, catalog = _inputs(spark, tables_dir)
    return L.star_nonempty_check(L.lake_star_tables(log, catalog))


def star_constraint_check_job(spark, tables_dir):
    """Null keys, repeated keys and over-long text of the five lake tables."""
    log, catalog = _inputs(spark, tables_dir)
    return L.star_constraint_check(L.lake_star_tables(log, catalog))


# ---- log reports ------------------------------------------------------------

def dedupe_play_log_job(spark, tables_dir):
    """One row per logged event (session, item)."""
    return LG.dedupe_play_log(_log(spark, tables_dir))


def value_frequencies_job(spark, tables_dir):
    """Rows per non-null page of the log."""
    return LG.page_frequencies(_log(spark, tables_dir))


def approx_listeners_per_song_job(spark, tables_dir):
    """Estimated distinct listeners and exact play counts per song."""
    return LG.approx_listeners_per_song(_log(spark, tables_dir))


def log_file_lateness_job(spark, tables_dir):
    """Per daily file: lines dated before or after the file's date, and the time range."""
    return LG.log_file_lateness(_log(spark, tables_dir))


# ---- incremental merges -------------------------------------------------------

# Song files before this path are the loaded table of the merge example.
SPLIT_SONG_PATH = "song_data/M"


def songs_insert_ignore_merge_job(spark, tables_dir):
    """Merge later song files into the song table loaded from earlier ones."""
    return M.songs_insert_ignore_merge(_catalog(spark, tables_dir), SPLIT_SONG_PATH,
                                     fresh_dir(spark, "songs_insert_ignore_merge"))


def users_level_upsert_merge_job(spark, tables_dir):
    """Merge later plays into the user table loaded from earlier ones."""
    return M.users_level_upsert_merge(_log(spark, tables_dir), SPLIT_FILE, fresh_dir(spark, "users_level_upsert_merge"))


def rowstore_music_load_job(spark, tables_dir):
    """Reset the row-store star and load the catalog, then the log file by file."""
    log, catalog = _inputs(spark, tables_dir)
    return rowstore_load(log, catalog, fresh_dir(spark, "rowstore_music_load")).counts()


def rowstore_time_job(spark, tables_dir):
    """The row-store time table: distinct whole-second play times, weekday 'Sun'..'Sat'."""
    return D.dim_time_play_seconds(_log(spark, tables_dir))


def song_lookup_misses_job(spark, tables_dir):
    """Plays the exact song lookup cannot place, counted by failing part."""
    log, catalog = _inputs(spark, tables_dir)
    return FX.song_lookup_misses(log, catalog)


# ---- listeners over time ---------------------------------------------------------

def users_history_job(spark, tables_dir):
    """One row per period in which a user's names, gender and level stayed the same."""
    return A.users_history(_log(spark, tables_dir))


def active_users_daily_job(spark, tables_dir):
    """Active users per day and per seven days, and users seen for the first time."""
    return A.active_users_daily(_log(spark, tables_dir))


def weekly_song_chart_job(spark, tables_dir):
    """Each week's ten most played songs with listeners and the previous week's rank."""
    return A.weekly_song_chart(_log(spark, tables_dir))
