"""Consolidated events, the three keyed tables and the lookups they serve."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import full_name
from starforge.operators.keys import dedupe_by_key
from starforge.operators.merge import upsert_rows
from starforge.plans.music.common import user_id_int

WRITE_ORDER = ("file_name", "ts")
CONSOLIDATED_COLUMNS = ("artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                        "location", "sessionId", "song", "userId")
CONSOLIDATED_DDL = ("artist STRING, firstName STRING, gender STRING, itemInSession BIGINT, lastName STRING, "
                    "length DOUBLE, level STRING, location STRING, sessionId BIGINT, song STRING, userId STRING")


@dataclass(frozen=True)
class KeyedTable:
    name: str
    partition_key: tuple[str, ...]
    clustering: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        return self.partition_key + self.clustering


ARTIST_LIBRARY = KeyedTable("artist_library", ("session_id",), ("item_in_session",))
USER_LIBRARY = KeyedTable("user_library", ("user_id", "session_id"), ("item_in_session",))
MUSIC_HISTORY = KeyedTable("music_history", ("song_title",), ("user_id",))


def with_artist(log: DataFrame) -> DataFrame:
    """Lines whose artist is neither null nor empty."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def consolidate_events(log: DataFrame) -> DataFrame:
    """Every line with an artist, eleven columns, repeats kept."""
    return with_artist(log).select(*CONSOLIDATED_COLUMNS)


def _rows(log: DataFrame) -> DataFrame:
    """Lines with an artist in the keyed-table vocabulary, plus their write order."""
    return with_artist(log).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        user_id_int().alias("user_id"), F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
        F.col("length").alias("song_length"), full_name("firstName", "lastName").alias("user"), *WRITE_ORDER)


def artist_library(log: DataFrame) -> DataFrame:
    rows = _rows(log).select("session_id", "item_in_session", "artist_name", "song_title", "song_length", *WRITE_ORDER)
    return dedupe_by_key(rows, list(ARTIST_LIBRARY.key), WRITE_ORDER, "last").drop(*WRITE_ORDER)


def user_library(log: DataFrame) -> DataFrame:
    rows = _rows(log).select("user_id", "session_id", "item_in_session", "artist_name", "song_title", "user",
                             *WRITE_ORDER)
    return dedupe_by_key(rows, list(USER_LIBRARY.key), WRITE_ORDER, "last").drop(*WRITE_ORDER)


def music_history(log: DataFrame) -> DataFrame:
    rows = _rows(log).select("song_title", "user_id", "user", *WRITE_ORDER)
    return dedupe_by_key(rows, list(MUSIC_HISTORY.key), WRITE_ORDER, "last").drop(*WRITE_ORDER)


KEYED_BUILDERS = {ARTIST_LIBRARY: artist_library, USER_LIBRARY: user_library, MUSIC_HISTORY: music_history}


# ---- lookups -----------------------------------------------------------------------
# The key filter is applied before the last-write selection; it commutes with it
# because it selects whole keys, and it reaches the Parquet scan as a pushed filter.

def session_item_lookup(log: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    one = log.where((F.col("sessionId") == session_id) & (F.col("itemInSession") == item_in_session))
    return artist_library(one)


def user_session_playlist(log: DataFrame, user_id: str, session_id: int) -> DataFrame:
    """Songs of one user's session in item order, with the user's name."""
    one = with_artist(log).where((F.col("userId") == user_id) & (F.col("sessionId") == session_id))
    rows = one.select(F.col("itemInSession").alias("item_in_session"), F.col("artist").alias("artist_name"),
                      F.col("song").alias("song_title"), full_name("firstName", "lastName").alias("user"),
                      *WRITE_ORDER)
    last = dedupe_by_key(rows, ["item_in_session"], WRITE_ORDER, "last").drop(*WRITE_ORDER)
    return last.orderBy("item_in_session")


def song_listeners(log: DataFrame, title: str) -> DataFrame:
    """Every user who played ``title``, named from their last such line; namesakes stay apart."""
    one = with_artist(log).where(F.col("song") == title)
    rows = one.select("userId", user_id_int().alias("user_id"), full_name("firstName", "lastName").alias("user"),
                      *WRITE_ORDER)
    return dedupe_by_key(rows, ["userId"], WRITE_ORDER, "last").select("user_id", "user")


def keyed_rows_upsert(log: DataFrame, split_file: str) -> DataFrame:
    """Upsert later files into the session table built from earlier ones; last write wins."""
    rows = with_artist(log).select(
        user_id_int().alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"), F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"), full_name("firstName", "lastName").alias("user"), *WRITE_ORDER)
    key = ["user_id", "session_id", "item_in_session"]
    target = dedupe_by_key(rows.where(F.col("file_name") < split_file), key, WRITE_ORDER, "last")
    batch = rows.where(F.col("file_name") >= split_file)
    return upsert_rows(target, batch, key, WRITE_ORDER).drop(*WRITE_ORDER)


def default_probe(log: DataFrame) -> dict:
    """Parameters for the lookups taken from the data: the first line with an artist
    in (file_name, ts, sessionId, itemInSession) order."""
    first = (with_artist(log).select(F.min_by(F.struct("sessionId", "itemInSession", "userId", "song"),
                                              F.struct("file_name", "ts", "sessionId", "itemInSession")).alias("p"))
             .first()["p"])
    if first is None:
        return {"session_id": None, "item_in_session": None, "user_id": None, "title": None}
    return {"session_id": first["sessionId"], "item_in_session": first["itemInSession"],
            "user_id": first["userId"], "title": first["song"]}
