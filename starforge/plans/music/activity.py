"""Who listened when: user versions over time, daily activity and the weekly chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import from_epoch_millis
from starforge.plans.music.common import plays, user_id_int

VERSION_FIELDS = ("firstName", "lastName", "gender", "level")
HISTORY_CHUNK_MILLIS = 3_600_000
CHART_SIZE = 10
ACTIVE_DAYS = 7


def logged_plays(log: DataFrame) -> DataFrame:
    """Plays without their repeated lines (same session and item)."""
    return plays(log).dropDuplicates(["sessionId", "itemInSession"])


def _run_numbers(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``run``: within ``keys`` by ``order``, how often ``values`` has changed so far."""
    window = Window.partitionBy(*keys).orderBy(order)
    same = F.col("values").eqNullSafe(F.lag("values").over(window))
    fresh = F.when((F.row_number().over(window) > 1) & same, 0).otherwise(1)
    return rows.withColumn("__fresh", fresh).withColumn("run", F.sum("__fresh").over(window.rowsBetween(Window.unboundedPreceding, 0))).drop("__fresh")


def users_history(log: DataFrame, chunk_millis: int = HISTORY_CHUNK_MILLIS) -> DataFrame:
    """One row per period in which a user's names, gender and level stayed the same over successive plays.

    Plays are ordered by (ts, sessionId, itemInSession).  Runs of equal values are first found within each user's
    hours, then the few runs of all hours are joined where they meet with equal values.  A busy user's plays are
    thus spread over tasks, and only their runs come together.
    """
    rows = logged_plays(log).where(F.col("userId") != "").select(
        user_id_int().alias("user_id"), F.struct(*VERSION_FIELDS).alias("values"), F.struct("ts", "sessionId", "itemInSession").alias("at"))
    hourly = rows.withColumn("chunk", F.floor(F.col("at.ts") / chunk_millis))
    runs = (_run_numbers(hourly, ["user_id", "chunk"], "at").groupBy("user_id", "chunk", "run")
            .agg(F.first("values").alias("values"), F.min("at").alias("at"), F.count("*").alias("plays")))
    versions = (_run_numbers(runs.drop("run"), ["user_id"], "at").withColumnRenamed("run", "version").groupBy("user_id", "version")
                .agg(F.first("values").alias("values"), F.min("at.ts").alias("since"), F.sum("plays").alias("plays")))
    until = F.lead("since").over(Window.partitionBy("user_id").orderBy("version"))
    return versions.withColumn("until", until).select(
        "user_id", F.col("version").cast("int").alias("version"), F.col("values.firstName").alias("first_name"),
        F.col("values.lastName").alias("last_name"), "values.gender", "values.level", from_epoch_millis("since").alias("valid_from"),
        from_epoch_millis("until").alias("valid_to"), F.col("until").isNull().alias("is_current"), "plays")


def active_users_daily(log: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Per calendar day: active users, active users of the last seven days, and users seen for the first time.

    A user's active days are merged into stretches, each lasting ``days - 1`` days beyond its last active day.  The
    users active over the last ``days`` days are then the stretches begun less those ended, so nobody counts twice
    and no user is repeated for every day.
    """
    active = (log.where(F.col("userId") != "").select("userId", F.to_date(from_epoch_millis("ts")).alias("day")).distinct())
    own = Window.partitionBy("userId").orderBy("day")
    gaps = active.select("day", F.lag("day").over(own).alias("before"), F.lead("day").over(own).alias("after"))
    apart = lambda early, late: F.coalesce(F.date_diff(late, early) >= days, F.lit(True))
    marks = gaps.select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("active"), apart(F.col("before"), F.col("day")).cast("int").alias("change"), F.col("before").isNull().cast("int").alias("new")),
        F.struct(F.date_add("day", days).alias("day"), F.lit(0).alias("active"), (-apart(F.col("day"), F.col("after")).cast("int")).alias("change"), F.lit(0).alias("new")))))
    daily = marks.groupBy("day").agg(F.sum("active").alias("active_users"), F.sum("change").alias("change"), F.sum("new").alias("new_users"))
    calendar = daily.where("active_users > 0").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day, so the running sum stays small however many users there are.
    filled = calendar.join(daily, "day", "left").na.fill(0)
    return filled.select("day", "active_users", F.sum("change").over(Window.orderBy("day")).alias("active_users_7d"), "new_users")


def weekly_song_chart(log: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Each week's most played songs up to rank ``size``, with listeners and the rank of the calendar week before.

    Equal play counts share a rank and the following ranks are skipped.  A rank depends on how many songs have each
    play count, so only those counts are put in order, not the songs of a week.
    """
    week = F.to_date(F.date_trunc("week", from_epoch_millis("ts")))
    rows = logged_plays(log).where("song is not null and artist is not null").select(
        week.alias("week_start"), F.col("song").alias("song_title"), F.col("artist").alias("artist_name"), F.nullif("userId", F.lit("")).alias("userId"))
    songs = rows.groupBy("week_start", "song_title", "artist_name").agg(F.count("*").alias("plays"), F.countDistinct("userId").alias("listeners"))
    better = Window.partitionBy("week_start").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (songs.groupBy("week_start", "plays").agg(F.count("*").alias("songs"))
             .select("week_start", "plays", (1 + F.coalesce(F.sum("songs").over(better), F.lit(0))).cast("int").alias("rank")))
    ranked = songs.join(ranks, ["week_start", "plays"])
    before = ranked.select(F.date_add("week_start", 7).alias("week_start"), "song_title", "artist_name", F.col("rank").alias("previous_rank"))
    return (ranked.where(F.col("rank") <= size).join(before, ["week_start", "song_title", "artist_name"], "left")
            .select("week_start", "rank", "song_title", "artist_name", "plays", "listeners", "previous_rank"))
