"""Fact tables of the music star and the log-level reports around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import format_timestamp, from_epoch_millis, from_epoch_whole_seconds, hash_key
from starforge.operators.keys import continue_ids, dense_ids
from starforge.plans.music.common import plays, user_id_int
from starforge.plans.music.dimensions import dim_artists_first_seen, dim_songs_first_seen


def fact_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays matching a catalog song on exact title and artist name, numbered 1..N.

    The inner join fans out over several matching catalog rows; the projection is
    then made distinct, so repeated lines and copied song files collapse.
    """
    p = plays(log).select("ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent")
    songs = catalog.select("title", "artist_name", "song_id", "artist_id")
    matched = p.join(songs, (p.song == songs.title) & (p.artist == songs.artist_name), "inner")
    start = from_epoch_millis("ts")
    rows = matched.select(
        start.alias("start_time"), user_id_int().alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"), F.month(start).alias("month"),
    )
    return dense_ids(rows, "songplay_id", id_type="int", distinct=True)


def fact_songplays_warehouse(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct inner matches on title and artist with whole-second UTC times and identity ids."""
    p = plays(log).select("ts", "userId", "level", "song", "artist", "sessionId", "location", "userAgent")
    songs = catalog.select("title", "artist_name", "song_id", "artist_id")
    matched = p.join(songs, (p.song == songs.title) & (p.artist == songs.artist_name), "inner")
    rows = matched.select(
        from_epoch_whole_seconds("ts").alias("start_time"), user_id_int().alias("user_id"), "level", "song_id",
        "artist_id", F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )
    return dense_ids(rows, "songplay_id", id_type="int", distinct=True)


def exact_length(column: str) -> Column:
    """Seconds in the row-store tables' type, in which lengths are compared."""
    return F.col(column).try_cast("decimal(20,10)")


def song_lookup_table(catalog: DataFrame) -> DataFrame:
    """(title, name, duration) -> one (song_id, artist_id): the lookup used by row-by-row loads.

    Only the first-seen row of each song and artist id counts, as those tables hold no other.  Several matches
    for a key are reduced to the least (song_id, artist_id), so lookups never fan out.
    """
    return song_lookup(dim_songs_first_seen(catalog), dim_artists_first_seen(catalog))


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """``song_lookup_table`` from the first-seen songs and artists."""
    named = songs.select("song_id", "title", "artist_id", "duration").join(artists.select("artist_id", "name"), "artist_id")
    return (named.groupBy("title", "name", "duration")
                 .agg(F.min(F.struct("song_id", "artist_id")).alias("__hit"))
                 .select("title", "name", "duration", "__hit.song_id", "__hit.artist_id"))


def find_songs(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """The play lines with the ``song_id`` and ``artist_id`` that ``song_lookup_table`` gives them, or nulls."""
    p = plays(log)
    found = p.join(lookup, (p.song == lookup.title) & (p.artist == lookup.name) & (exact_length("length") == lookup.duration),
                   "left")
    return found.select(*[p[c] for c in log.columns], "song_id", "artist_id")


def number_plays(found: DataFrame, start_id: int = 1) -> DataFrame:
    """Fact rows of the lines that ``find_songs`` returned, numbered from ``start_id``."""
    rows = found.select(
        from_epoch_whole_seconds("ts").alias("start_time"), user_id_int().alias("user_id"), "level", "song_id",
        "artist_id", F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )
    return dense_ids(rows, "songplay_id", start=start_id, id_type="int")


def lookup_plays(log: DataFrame, lookup: DataFrame, start_id: int = 1) -> DataFrame:
    """One row per play line with ids from ``song_lookup_table`` (or nulls), numbered from ``start_id``."""
    return number_plays(find_songs(log, lookup), start_id)


def fact_songplays_lookup(log: DataFrame, catalog: DataFrame, start_id: int = 1) -> DataFrame:
    """One row per play line, with song and artist ids from an exact (title, artist, duration) lookup.

    Songs and artists are matched by their first-seen rows.  The lookup table has one row per key, so the row
    count always equals the play count.
    """
    return lookup_plays(log, song_lookup_table(catalog), start_id)


def fact_songplays_hashed(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play left-joined on title, artist and whole-second duration, keyed by an MD5 hash.

    Repeated lines stay separate and several matches fan out, so the key can
    repeat; ``fact_hash_key_repeats`` reports that.
    """
    p = plays(log).withColumn("length_s", F.round(F.col("length"), 0))
    songs = catalog.select("title", "artist_name", F.round(F.col("duration"), 0).alias("duration_s"),
                           "song_id", "artist_id")
    cond = (p.song == songs.title) & (p.artist == songs.artist_name) & (p.length_s == songs.duration_s)
    joined = p.join(songs, cond, "left")
    start = from_epoch_whole_seconds("ts")
    return joined.select(
        hash_key(F.col("sessionId"), start).alias("songplay_id"), start.alias("start_time"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))


def fact_hash_key_repeats(fact: DataFrame) -> DataFrame:
    """Hash keys occurring more than once, with their row counts."""
    return (fact.groupBy("songplay_id").agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1))


def songplay_ids_continued(target_plays: DataFrame, batch_plays: DataFrame) -> DataFrame:
    """Number batch play lines after the target's greatest id, densely.

    The target is numbered 1..T first; the batch then gets T+1..T+B.
    """
    def shape(df):
        return df.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts")
    target = dense_ids(shape(target_plays), "songplay_id")
    return continue_ids(target, shape(batch_plays), "songplay_id")


def play_time_text(log: DataFrame) -> DataFrame:
    """Each play line's time as a timestamp and as display text."""
    start = from_epoch_millis("ts")
    return plays(log).select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                             start.alias("start_time"), format_timestamp(start).alias("datetime"))


def song_lookup_misses(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays whose exact (title, artist, duration) lookup finds no song, counted by reason.

    'title': no catalog song has the title; 'artist': the title exists but not under
    the play's artist name (the artist's first-seen name); 'duration': title and
    artist exist but no duration equals the play's length.  Plays are counted per
    (song, artist, length) before the joins, so a hit song is one row there.
    """
    lookup = song_lookup_table(catalog)
    p = plays(log).groupBy("song", "artist", exact_length("length").alias("length")).agg(F.count(F.lit(1)).alias("plays"))
    titles = lookup.select(F.col("title").alias("song")).distinct().withColumn("__t", F.lit(True))
    pairs = (lookup.select(F.col("title").alias("song"), F.col("name").alias("artist")).distinct()
             .withColumn("__a", F.lit(True)))
    exact = (lookup.select(F.col("title").alias("song"), F.col("name").alias("artist"),
                           F.col("duration").alias("length")).distinct().withColumn("__d", F.lit(True)))
    checked = (p.join(titles, "song", "left").join(pairs, ["song", "artist"], "left")
                .join(exact, ["song", "artist", "length"], "left"))
    reason = (F.when(F.col("__t").isNull(), "title").when(F.col("__a").isNull(), "artist")
               .when(F.col("__d").isNull(), "duration"))
    return (checked.where(reason.isNotNull()).groupBy(reason.alias("reason"))
                   .agg(F.sum("plays").alias("play_count")))
