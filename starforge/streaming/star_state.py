"""An incrementally maintained music star with a commit log.

Songs, artists and the song lookup are loaded once from the catalog.  Each batch
of log lines (one daily file, or one streaming micro-batch) then

* appends its play lines to ``songplays`` with ids continuing after the last commit,
* writes its distinct whole-second play times for ``time``,
* writes, for each of its users, the first and last play for ``users``: names and gender
  come from a user's first play and the level from the last, by (ts, sessionId, itemInSession).

A batch reads its own lines once and writes nothing about other users or times; readers merge
the batches.  The user rows keep the ordering keys of those first and last plays, so merging
is associative: the tables do not depend on how the files are cut into batches.

A batch writes its outputs under ``batches/<id>/`` (replacing any partial earlier
attempt) and only then appends its row to ``_commits``.  Readers consider
committed batches only, and a batch id already committed is skipped, so replays
and restarts change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import from_epoch_whole_seconds
from starforge.operators.sinks import write_parquet, write_partitioned
from starforge.operators.util import read_if_written
from starforge.plans.music.common import PLAY_PAGE, plays, user_id_int
from starforge.plans.music.dimensions import (PLAY_ORDER, dim_artists_first_seen, dim_songs_first_seen,
                                              time_rows)
from starforge.plans.music.facts import find_songs, number_plays, song_lookup
from starforge.session import ensure_utc

# What a batch needs of its lines: for the commit log, users and times, and to find the songs played.
LINE = ("file_name", "page", *PLAY_ORDER, "userId", "firstName", "lastName", "gender", "level")
PLAYED = ("song", "artist", "length", "location", "userAgent")
# What the fact rows take from a play whose song has been found.
NUMBERED = ("ts", "userId", "level", "song_id", "artist_id", "sessionId", "location", "userAgent")
COMMITS_DDL = "batch_id BIGINT, files ARRAY<STRING>, max_songplay_id BIGINT"
PLAY_KEY_DDL = "STRUCT<ts: BIGINT, sessionId: BIGINT, itemInSession: BIGINT>"
USER_STATE_DDL = (f"user_id INT, first STRUCT<first_name: STRING, last_name: STRING, gender: STRING>, first_key {PLAY_KEY_DDL}, "
                  f"level STRING, last_key {PLAY_KEY_DDL}")


def _user_candidates(log: DataFrame) -> DataFrame:
    """Per user in a batch: first and last play with their ordering keys."""
    p = plays(log).withColumn("user_id", user_id_int()).where(F.col("user_id").isNotNull())
    key = F.struct(*[F.col(c) for c in PLAY_ORDER])
    return p.groupBy("user_id").agg(
        F.min_by(F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                          "gender"), key).alias("first"),
        F.min(key).alias("first_key"),
        F.max_by(F.col("level"), key).alias("level"),
        F.max(key).alias("last_key"))


def merge_user_states(parts: DataFrame) -> DataFrame:
    """Fold the candidates of any number of batches into one row per user (associative and idempotent)."""
    return parts.groupBy("user_id").agg(
        F.min_by("first", "first_key").alias("first"), F.min("first_key").alias("first_key"),
        F.max_by("level", "last_key").alias("level"), F.max("last_key").alias("last_key"))


def users_view(state: DataFrame) -> DataFrame:
    return state.select("user_id", F.col("first.first_name").alias("first_name"),
                        F.col("first.last_name").alias("last_name"), F.col("first.gender").alias("gender"), "level")


class StarState:
    """The tables and commit log of an incrementally loaded star under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list | None = None

    # -- loading ---------------------------------------------------------------
    def load_catalog(self, catalog: DataFrame) -> None:
        """Reset the star and load songs, artists and the song lookup (insert-or-ignore)."""
        songs, artists = [self.spark.read.schema(df.schema).parquet(write_parquet(df, f"{self.root}/{name}"))
                          for name, df in (("songs", dim_songs_first_seen(catalog)), ("artists", dim_artists_first_seen(catalog)))]
        write_parquet(song_lookup(songs, artists), f"{self.root}/song_lookup")

    # -- reading ---------------------------------------------------------------
    def commits(self, refresh: bool = False) -> list:
        """Committed batches, one small row each, oldest first (read once, then kept)."""
        if self._commits is None or refresh:
            rows = read_if_written(self.spark, f"{self.root}/_commits", COMMITS_DDL).collect()
            self._commits = sorted(rows, key=lambda r: r.batch_id)
        return self._commits

    def committed_files(self) -> set[str]:
        return {f for c in self.commits() for f in c.files}

    def _parts(self, name: str) -> list[str]:
        return [f"{self.root}/batches/{c.batch_id}/{name}" for c in self.commits()]

    def _union(self, name: str, ddl: str) -> DataFrame:
        paths = self._parts(name)
        if not paths:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.parquet(*paths)

    def songplays(self) -> DataFrame:
        return self._union("songplays", "songplay_id INT, start_time TIMESTAMP, user_id INT, level STRING, "
                           "song_id STRING, artist_id STRING, session_id BIGINT, location STRING, user_agent STRING")

    def time(self) -> DataFrame:
        seconds = self._union("time", "start_time TIMESTAMP").distinct()
        return seconds.select(*time_rows(F.col("start_time"), "abbr"))

    def users(self) -> DataFrame:
        return users_view(merge_user_states(self._union("users", USER_STATE_DDL)))

    def tables(self) -> dict[str, DataFrame]:
        return {"songplays": self.songplays(), "users": self.users(), "time": self.time(),
                "songs": self.spark.read.parquet(f"{self.root}/songs"),
                "artists": self.spark.read.parquet(f"{self.root}/artists")}

    def counts(self) -> DataFrame:
        rows = [(name, df.count()) for name, df in self.tables().items()]
        return self.spark.createDataFrame(rows, "table STRING, row_count BIGINT")

    def find_songs(self, log: DataFrame) -> DataFrame:
        """The play lines of ``log`` with their song and artist ids."""
        return find_songs(log, self.spark.read.parquet(f"{self.root}/song_lookup"))

    # -- one batch -------------------------------------------------------------------
    def apply(self, batch_log: DataFrame, batch_id: int, files: Iterable[str] | None = None) -> bool:
        """Apply one batch of raw log lines, or of play lines whose songs ``find_songs`` has found already.

        Returns False when ``batch_id`` was already committed.
        ``files`` names the batch's files for the commit log; by default they are taken from the lines.
        """
        commits = self.commits(refresh=True)
        if any(c.batch_id == batch_id for c in commits):
            return False
        held = batch_log.select(*LINE, *(() if "song_id" in batch_log.columns else PLAYED)).persist()
        try:
            self._write(held, batch_log, int(batch_id), commits, files)
        finally:
            held.unpersist()
        self._commits = None
        return True

    def _write(self, held: DataFrame, found: DataFrame, batch_id: int, commits: list, files: Iterable[str] | None) -> None:
        out = f"{self.root}/batches/{batch_id}"
        counted = held.groupBy("file_name").agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays")).collect()
        if files is None:
            files = [r.file_name for r in counted]
        last = commits[-1].max_songplay_id if commits else 0
        # Numbering uses its first shuffle twice, which Spark only allows for plays read from files, not from memory.
        if "song_id" not in found.columns:
            found = self.find_songs(held).select(*NUMBERED)
            found = self.spark.read.schema(found.schema).parquet(write_parquet(found, f"{out}/found"))
        number_plays(found, last + 1).write.mode("overwrite").parquet(f"{out}/songplays")

        seconds = plays(held).select(from_epoch_whole_seconds("ts").alias("start_time")).distinct()
        seconds.write.mode("overwrite").parquet(f"{out}/time")

        _user_candidates(held).write.mode("overwrite").parquet(f"{out}/users")

        # Every play has one row, and ids have no gaps.
        commit = self.spark.createDataFrame([(batch_id, sorted(set(files)), last + sum(r.plays for r in counted))], COMMITS_DDL)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")


def rowstore_load(log: DataFrame, catalog: DataFrame | None, root: str, files_per_commit: int = 1) -> StarState:
    """Load the catalog (unless already loaded), then the daily log files in file_name order,
    committing every ``files_per_commit`` files.  Files already committed are skipped, so
    calling this again after a stop resumes where it ended."""
    ensure_utc(log.sparkSession)
    state = StarState(log.sparkSession, root)
    if catalog is not None and not state.commits():
        state.load_catalog(catalog)
    done = state.committed_files()
    names = [r[0] for r in log.select("file_name").distinct().collect()]
    pending = sorted(n for n in names if n not in done)
    next_id = max((c.batch_id for c in state.commits()), default=-1) + 1
    if not pending:
        return state
    # Songs are found and lines laid out by file once, so that a commit reads its own files only and never the catalog.
    found = state.find_songs(log.where(F.col("file_name").isin(pending)))
    by_file = write_partitioned(found, f"{state.root}/staged/{uuid.uuid4().hex}", ["file_name"], split_large=True)
    staged = log.sparkSession.read.schema(found.schema).parquet(by_file)
    for i in range(0, len(pending), files_per_commit):
        chunk = pending[i:i + files_per_commit]
        state.apply(staged.where(F.col("file_name").isin(chunk)), next_id, chunk)
        next_id += 1
    return state
