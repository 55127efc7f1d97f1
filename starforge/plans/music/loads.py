"""Whole music-star jobs: the lake, warehouse and scheduled loads, and their checks."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import quality
from starforge.operators.sinks import (count_small_partitions, load_append, load_replace, read_jdbc, reset_tables, write_jdbc,
                                      write_parquet, write_partitioned, write_small_partitions)
from starforge.operators.util import run_together
from starforge.plans.music import dimensions as D
from starforge.plans.music import facts as FX
from starforge.session import checkpoint_dir
from starforge.sources.staging import stage_by_name
from starforge.specs import LAKE_STAR

STAR_KEYS = {"songs": "song_id", "artists": "artist_id", "users": "user_id", "time": "start_time",
             "songplays": "songplay_id"}


def lake_star_tables(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five lake tables as DataFrames, in load order."""
    return {
        "songs": D.dim_songs(catalog),
        "artists": D.dim_artists(catalog),
        "users": D.dim_users(log),
        "time": D.dim_time(log),
        "songplays": FX.fact_songplays(log, catalog),
    }


def write_lake_table(name: str, df: DataFrame, path: str) -> None:
    spec = next(s for s in LAKE_STAR if s.name == name)
    if name == "songs":
        write_small_partitions(df, path, spec.partition_by)
    elif spec.partition_by:
        write_partitioned(df, path, spec.partition_by, split_large=True)
    else:
        write_parquet(df, path)


def count_lake_table(name: str, df: DataFrame, path: str) -> DataFrame:
    """The ``row_count`` of the table that ``write_lake_table`` left at ``path``."""
    if name == "songs":
        spec = next(s for s in LAKE_STAR if s.name == name)
        return count_small_partitions(df.sparkSession, path, df.schema, spec.partition_by)
    return df.sparkSession.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))


def lake_music_star(log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Build and overwrite the five lake tables under ``out``; return their read-back counts."""
    tables = lake_star_tables(log, catalog)
    run_together(log.sparkSession, *[partial(write_lake_table, name, df, f"{out}/{name}") for name, df in tables.items()])
    counts = [count_lake_table(name, df, f"{out}/{name}").select(F.lit(name).alias("table"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _greatest_other_id(spark: SparkSession, path: str, year: int, month: int) -> int:
    """The greatest fact id outside one month; 0 when there is none or no fact table yet."""
    try:
        facts = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    others = facts.where((F.col("year") != year) | (F.col("month") != month))
    return others.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]


def lake_month_refresh(log: DataFrame, catalog: DataFrame, out: str, year: int, month: int) -> DataFrame:
    """Rebuild the (year, month) partitions of ``time`` and ``songplays`` under ``out``.

    Only log files under ``log_data/<year>/<MM>/`` are read (a prefix filter the
    scan pushes down), and only plays whose UTC time falls in that month are kept.
    Each table's ``year=<year>/month=<month>`` directory is overwritten as a whole,
    so other months stay untouched and a month with no plays left ends up empty.
    The month's fact ids follow the greatest id of the other months, so ids stay unique.
    """
    prefix = f"log_data/{year:04d}/{month:02d}/"
    month_log = log.where(F.col("file_name").startswith(prefix))
    ts = F.timestamp_millis("ts")
    in_month = month_log.where((F.year(ts) == year) & (F.month(ts) == month))
    spark = log.sparkSession
    taken = _greatest_other_id(spark, f"{out}/songplays", year, month)
    plays = FX.fact_songplays(in_month, catalog).withColumn("songplay_id", F.col("songplay_id") + taken)
    # Both end in a shuffle whose partitions adaptive execution sizes, so their files need no other.
    run_together(spark, *[partial(write_parquet, df.drop("year", "month"), f"{out}/{name}/year={year}/month={month}")
                          for name, df in (("time", D.dim_time(in_month)), ("songplays", plays))])
    rows = []
    for name in ("time", "songplays"):
        rows.append(spark.read.parquet(f"{out}/{name}").groupBy("year", "month")
                    .agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("table"), F.col("year").cast("int").alias("year"),
                            F.col("month").cast("int").alias("month"), "row_count"))
    return rows[0].unionByName(rows[1])


# ---- warehouse -------------------------------------------------------------

STAGING_EVENTS_DDL = (
    "artist STRING, auth STRING, first_name STRING, gender STRING, item_in_session INT, last_name STRING, "
    "length DOUBLE, level STRING, location STRING, method STRING, page STRING, registration DOUBLE, "
    "session_id BIGINT, song STRING, status INT, start_time BIGINT, user_agent STRING, user_id INT"
)
STAGING_SONGS_DDL = (
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, year INT"
)
WAREHOUSE_TABLES = {
    "staging_events": STAGING_EVENTS_DDL,
    "staging_songs": STAGING_SONGS_DDL,
    "songs": "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE",
    "artists": "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
    "users": "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING",
    "time": "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday STRING",
    "songplays": "songplay_id INT, start_time TIMESTAMP, user_id INT, level STRING, song_id STRING, "
                 "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING",
}


def staged_events_by_name(log: DataFrame) -> DataFrame:
    """Log records in the typed staging layout; ``ts`` feeds ``start_time`` (epoch ms kept)."""
    return stage_by_name(log, STAGING_EVENTS_DDL, paths={"start_time": "ts"})


def staged_songs_by_name(catalog: DataFrame) -> DataFrame:
    return stage_by_name(catalog, STAGING_SONGS_DDL)


def _staged_as_log(staged: DataFrame) -> DataFrame:
    """Give staged events the field names of the raw log so the dimension rules apply unchanged."""
    return staged.select(
        "artist", "auth", F.col("first_name").alias("firstName"), "gender",
        F.col("item_in_session").alias("itemInSession"), F.col("last_name").alias("lastName"), "length",
        "level", "location", "method", "page", "registration", F.col("session_id").alias("sessionId"), "song",
        "status", F.col("start_time").alias("ts"), F.col("user_agent").alias("userAgent"),
        F.col("user_id").cast("string").alias("userId"))


def warehouse_star_tables(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    log = _staged_as_log(staged_events)
    return {
        "songs": D.dim_songs(staged_songs),
        "artists": D.dim_artists(staged_songs),
        "users": D.dim_users_latest_event(log),
        "time": D.dim_time_all_events(log),
        "songplays": FX.fact_songplays_warehouse(log, staged_songs),
    }


def warehouse_music_star(log: DataFrame, catalog: DataFrame, location: str, database: str = "warehouse") -> DataFrame:
    """Reset staging and star tables, stage both sources, load the star by insert-select."""
    spark = log.sparkSession
    reset_tables(spark, database, WAREHOUSE_TABLES, location)
    load_replace(staged_events_by_name(log), f"{database}.staging_events")
    load_replace(staged_songs_by_name(catalog), f"{database}.staging_songs")
    tables = warehouse_star_tables(spark.table(f"{database}.staging_events"), spark.table(f"{database}.staging_songs"))
    for name, df in tables.items():
        load_append(df.select(*spark.table(f"{database}.{name}").columns), f"{database}.{name}")
    parts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table"), "row_count") for name in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- scheduled -------------------------------------------------------------

SCHEDULED_TABLES = {
    "staging_events": "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
                      "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
                      "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, "
                      "userAgent STRING, userId STRING, file_name STRING",
    "staging_songs": "num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
                     "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, "
                     "year BIGINT, file_path STRING",
    "songplays": "songplay_id STRING, start_time TIMESTAMP, user_id STRING, level STRING, song_id STRING, "
                 "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING",
    "songs": "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE",
    "artists": "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
    "users": "user_id STRING, first_name STRING, last_name STRING, gender STRING, level STRING",
    "time": "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday STRING",
}
SCHEDULED_STAR = ("songplays", "songs", "artists", "users", "time")


def run_month_prefix(run_time: datetime, template: str = "log_data/{year:04d}/{month:02d}/") -> str:
    return template.format(year=run_time.year, month=run_time.month)


def scheduled_reset(spark: SparkSession, location: str, database: str = "scheduled") -> None:
    reset_tables(spark, database, SCHEDULED_TABLES, location)


def scheduled_run(log: DataFrame, catalog: DataFrame, run_time: datetime, database: str = "scheduled") -> DataFrame:
    """One scheduled run: stage the run month and the catalog, append facts, replace dimensions, check.

    Raises ``ValueError`` naming the first empty table.
    """
    spark = log.sparkSession
    prefix = run_month_prefix(run_time)
    load_replace(log.where(F.col("file_name").startswith(prefix)), f"{database}.staging_events")
    load_replace(catalog, f"{database}.staging_songs")
    events = spark.table(f"{database}.staging_events")
    songs = spark.table(f"{database}.staging_songs")
    checkpoint_dir(spark)
    fact = FX.fact_songplays_hashed(events, songs).checkpoint()
    load_append(fact, f"{database}.songplays")
    load_replace(D.dim_songs(songs), f"{database}.songs")
    load_replace(D.dim_artists_distinct(songs), f"{database}.artists")
    load_replace(D.dim_users_by_level(events), f"{database}.users")
    load_replace(D.dim_time_per_play(fact), f"{database}.time")
    return quality.checked_counts({t: spark.table(f"{database}.{t}") for t in SCHEDULED_STAR})


# ---- checks ------------------------------------------------------------------

def star_nonempty_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per star table; raises when any of them, the fact included, is empty."""
    return quality.checked_counts(tables).withColumn("passed", F.col("row_count") > 0)


def star_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.check_constraints({name: (df, [STAR_KEYS[name]]) for name, df in tables.items()})


def export_star_to_database(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                            mode: str = "overwrite") -> DataFrame:
    """Load each star table into a relational database by JDBC and count it read back."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        write_jdbc(df, url, name, properties, mode)
        counts.append((name, read_jdbc(spark, url, name, properties).count()))
    return spark.createDataFrame(counts, "table STRING, row_count BIGINT")
