"""Dimension tables of the music star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (CALENDAR_PARTS, calendar_parts, from_epoch_millis,
                                 from_epoch_whole_seconds, weekday_label)
from starforge.operators.keys import dedupe_by_key, latest_per_key
from starforge.plans.music.common import plays, user_id_int

ARRIVAL_ORDER = ("file_path",)
PLAY_ORDER = ("ts", "sessionId", "itemInSession")


# ---- songs -----------------------------------------------------------------

def dim_songs(catalog: DataFrame) -> DataFrame:
    """Every distinct (song_id, title, artist_id, year, duration) tuple."""
    return catalog.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                          "duration").distinct()


def dim_songs_first_seen(catalog: DataFrame) -> DataFrame:
    """Insert-or-ignore load: the first catalog row of each song id (file_path order) wins."""
    first = dedupe_by_key(catalog.select("song_id", "title", "artist_id", "year", "duration", "file_path"),
                          ["song_id"], ARRIVAL_ORDER, "first")
    return first.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                        F.col("duration").cast("decimal(20,10)").alias("duration"))


# ---- artists ---------------------------------------------------------------

def _artist_columns() -> list:
    return [F.col("artist_id"), F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")]


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Artist fields from the rows holding each artist's greatest song id; ties survive."""
    # One row per version of an artist, with its greatest song id, leaves the map side.
    rows = (catalog.select("song_id", *_artist_columns()).groupBy("artist_id", "name", "location", "latitude", "longitude")
            .agg(F.max("song_id").alias("song_id")))
    top = latest_per_key(rows, ["artist_id"], "song_id")
    return top.select("artist_id", "name", "location", "latitude", "longitude")


def dim_artists_distinct(catalog: DataFrame) -> DataFrame:
    """Every distinct artist tuple of the catalog."""
    return catalog.select(*_artist_columns()).distinct()


def dim_artists_first_seen(catalog: DataFrame) -> DataFrame:
    """Insert-or-ignore load: the first catalog row of each artist id wins; coordinates as float."""
    first = dedupe_by_key(
        catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude",
                       "file_path"),
        ["artist_id"], ARRIVAL_ORDER, "first")
    return first.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                        F.col("artist_latitude").cast("float").alias("latitude"),
                        F.col("artist_longitude").cast("float").alias("longitude"))


# ---- users -----------------------------------------------------------------

def _user_columns() -> list:
    return ["user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
            "gender", "level"]


def dim_users(log: DataFrame) -> DataFrame:
    """Attributes on each user's latest play; plays tied on the latest ts all count."""
    # One row per version of a user, with its latest time, leaves the map side.
    p = (plays(log).withColumn("user_id", user_id_int()).select("ts", *_user_columns())
         .groupBy("user_id", "first_name", "last_name", "gender", "level").agg(F.max("ts").alias("ts")))
    latest = latest_per_key(p, ["user_id"], "ts")
    return latest.select("user_id", "first_name", "last_name", "gender", "level")


def dim_users_latest_event(log: DataFrame) -> DataFrame:
    """Attributes at each user's latest event of any kind, kept only when it is a play."""
    events = (log.withColumn("user_id", user_id_int()).select("ts", "page", *_user_columns())
              .groupBy("page", "user_id", "first_name", "last_name", "gender", "level").agg(F.max("ts").alias("ts")))
    latest = latest_per_key(events, ["user_id"], "ts", where=F.col("page") == "NextSong")
    return latest.select("user_id", "first_name", "last_name", "gender", "level")


def dim_users_by_level(log: DataFrame) -> DataFrame:
    """Every distinct user tuple on plays: a level or name change gives another row."""
    return plays(log).select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                             F.col("lastName").alias("last_name"), "gender", "level").distinct()


def dim_users_first_name_last_level(log: DataFrame) -> DataFrame:
    """Upsert that updates only the level: names and gender from the first play, level
    from the last play (even a null), plays ordered by (ts, sessionId, itemInSession)."""
    p = plays(log).withColumn("user_id", user_id_int()).where(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in PLAY_ORDER])
    agg = p.groupBy("user_id").agg(
        F.min_by(F.struct("firstName", "lastName", "gender"), order).alias("first"),
        F.max_by(F.struct("level"), order).alias("last"))
    return agg.select("user_id", F.col("first.firstName").alias("first_name"),
                      F.col("first.lastName").alias("last_name"), F.col("first.gender").alias("gender"),
                      F.col("last.level").alias("level"))


# ---- time ------------------------------------------------------------------

def time_rows(start_time, weekday_style: str) -> list:
    parts = calendar_parts(start_time)
    return [F.col("start_time"), *[parts[p].alias(p) for p in CALENDAR_PARTS],
            weekday_label(start_time, weekday_style).alias("weekday")]


def dim_time(log: DataFrame) -> DataFrame:
    """Each distinct play instant (milliseconds kept) with calendar parts; weekday 1..7 from Sunday."""
    instants = plays(log).select(F.col("ts")).distinct().select(from_epoch_millis("ts").alias("start_time"))
    return instants.select(*time_rows(F.col("start_time"), "number"))


def dim_time_all_events(log: DataFrame) -> DataFrame:
    """Distinct whole-second times of every event, weekday as 'SUN'..'SAT'."""
    seconds = log.select(F.floor(F.col("ts") / 1000).alias("s")).distinct()
    instants = seconds.select(F.timestamp_seconds(F.col("s").cast("bigint")).alias("start_time"))
    return instants.select(*time_rows(F.col("start_time"), "upper"))


def dim_time_play_seconds(log: DataFrame) -> DataFrame:
    """Distinct whole-second play times, weekday as 'Sun'..'Sat' (row-store load)."""
    seconds = plays(log).select(F.floor(F.col("ts") / 1000).alias("s")).distinct()
    instants = seconds.select(F.timestamp_seconds(F.col("s").cast("bigint")).alias("start_time"))
    return instants.select(*time_rows(F.col("start_time"), "abbr"))


def dim_time_per_play(fact: DataFrame) -> DataFrame:
    """One time row per fact row, not made distinct; weekday '0'..'6' from Sunday."""
    return fact.select("start_time").select(*time_rows(F.col("start_time"), "zero_text"))


def whole_second_time(ts_col: str = "ts"):
    return from_epoch_whole_seconds(ts_col)
