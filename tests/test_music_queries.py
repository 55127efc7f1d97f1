"""Music-star queries against their reference SQL, on the sample tables and on odd rows."""

import pytest

from starforge.compare import multiset_diff
from starforge.plans.music import jobs as J
from starforge.plans.sql import reference_sql

PACKAGE = "starforge.plans.music"

CASES = {
    "dim_songs": J.dim_songs_job,
    "dim_artists": J.dim_artists_job,
    "dim_artists_distinct": J.dim_artists_distinct_job,
    "dim_artists_first_seen": J.dim_artists_first_seen_job,
    "dim_songs_first_seen": J.dim_songs_first_seen_job,
    "dim_users": J.dim_users_job,
    "dim_users_latest_event": J.dim_users_latest_event_job,
    "dim_users_by_level": J.dim_users_by_level_job,
    "dim_users_first_name_last_level": J.dim_users_first_name_last_level_job,
    "dim_time": J.dim_time_job,
    "dim_time_all_events": J.dim_time_all_events_job,
    "dim_time_per_play": J.dim_time_per_play_job,
    "fact_songplays": J.fact_songplays_job,
    "fact_songplays_lookup": J.fact_songplays_lookup_job,
    "fact_songplays_hashed": J.fact_songplays_hashed_job,
    "fact_hash_key_repeats": J.fact_hash_key_repeats_job,
    "songplay_ids_continued": J.songplay_ids_continued_job,
    "play_time_text": J.play_time_text_job,
    "dedupe_play_log": J.dedupe_play_log_job,
    "value_frequencies": J.value_frequencies_job,
    "log_file_lateness": J.log_file_lateness_job,
    "staged_events_by_name": J.staged_events_by_name_job,
    "lake_music_star": J.lake_music_star_job,
    "lake_month_refresh": J.lake_month_refresh_job,
    "warehouse_music_star": J.warehouse_music_star_job,
    "scheduled_music_load": J.scheduled_music_load_job,
    "star_nonempty_check": J.star_nonempty_check_job,
    "star_constraint_check": J.star_constraint_check_job,
    "rowstore_music_load": J.rowstore_music_load_job,
    "rowstore_time": J.rowstore_time_job,
    "song_lookup_misses": J.song_lookup_misses_job,
    "users_history": J.users_history_job,
    "active_users_daily": J.active_users_daily_job,
    "weekly_song_chart": J.weekly_song_chart_job,
}


def _check(spark, tables_dir, con, name):
    df = CASES[name](spark, tables_dir)
    got = df.collect()
    expected = con.execute(reference_sql(PACKAGE, name)).fetchall()
    diff = multiset_diff(got, expected)
    assert diff is None, f"{name}: {diff}"


def test_listener_estimates_are_within_ten_percent(spark, sf_dir):
    from pyspark.sql import functions as F
    from starforge.sources.tables import read_table
    log = read_table(spark, sf_dir, "play_log")
    approx = J.approx_listeners_per_song_job(spark, sf_dir)
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
    exact = plays.groupBy("artist", "song").agg(F.countDistinct("userId").alias("exact"),
                                                F.count(F.lit(1)).alias("plays"))
    joined = approx.join(exact, ["artist", "song"], "full_outer").collect()
    assert all(r.exact is not None and r.approx_listeners is not None for r in joined)
    assert all(abs(r.approx_listeners - r.exact) <= 0.1 * r.exact for r in joined)
    assert all(r.play_count == r.plays for r in joined)


def test_scheduled_rerun_doubles_only_the_fact(spark, sf_dir):
    from starforge.plans.music import loads as L
    from starforge.session import fresh_dir
    from starforge.sources.tables import read_table
    log, catalog = read_table(spark, sf_dir, "play_log"), read_table(spark, sf_dir, "song_catalog")
    L.scheduled_reset(spark, fresh_dir(spark, "scheduled-twice"), database="scheduled_twice")
    first = {r.table: r.row_count for r in L.scheduled_run(log, catalog, J.DEFAULT_RUN_TIME, "scheduled_twice").collect()}
    second = {r.table: r.row_count for r in L.scheduled_run(log, catalog, J.DEFAULT_RUN_TIME, "scheduled_twice").collect()}
    assert second["songplays"] == 2 * first["songplays"]
    assert all(second[t] == first[t] for t in first if t != "songplays")


def test_lake_rerun_and_month_refresh_are_idempotent(spark, sf_dir):
    from starforge.plans.music import loads as L
    from starforge.session import fresh_dir
    from starforge.sources.tables import read_table
    log, catalog = read_table(spark, sf_dir, "play_log"), read_table(spark, sf_dir, "song_catalog")
    out = fresh_dir(spark, "lake-twice")
    first = sorted(map(tuple, L.lake_music_star(log, catalog, out).collect()))
    second = sorted(map(tuple, L.lake_music_star(log, catalog, out).collect()))
    assert first == second
    a = sorted(map(tuple, L.lake_month_refresh(log, catalog, out, 2018, 11).collect()))
    b = sorted(map(tuple, L.lake_month_refresh(log, catalog, out, 2018, 11).collect()))
    assert a == b
    others = [r for r in a if (r[1], r[2]) != (2018, 11)]
    before = spark.read.parquet(f"{out}/time").where("NOT (year = 2018 AND month = 11)").count()
    assert sum(r[3] for r in others if r[0] == "time") == before


def test_month_refresh_keeps_fact_ids_unique(spark, small_dir):
    """A second month is made by moving copies of the plays 30 days on."""
    from pyspark.sql import functions as F

    from starforge.plans.music import facts as FX
    from starforge.plans.music import loads as L
    from starforge.session import fresh_dir
    from starforge.sources.tables import read_table

    log, catalog = read_table(spark, small_dir, "play_log"), read_table(spark, small_dir, "song_catalog")
    later = log.withColumn("ts", F.col("ts") + 30 * 86_400_000).withColumn("file_name", F.replace("file_name", F.lit("/11/"), F.lit("/12/")))
    both, out = log.unionByName(later), fresh_dir(spark, "two-months")
    for name, table in (("time", L.D.dim_time(both)), ("songplays", FX.fact_songplays(both, catalog))):
        L.write_lake_table(name, table, f"{out}/{name}")
    december = lambda: sorted(map(tuple, spark.read.parquet(f"{out}/songplays").where("month = 12").select("songplay_id", "start_time", "user_id").collect()))
    before = december()
    for _ in range(2):
        L.lake_month_refresh(both, catalog, out, 2018, 11).collect()
        ids = [r[0] for r in spark.read.parquet(f"{out}/songplays").select("songplay_id").collect()]
        assert len(before) > 0 and len(ids) > len(before) and len(set(ids)) == len(ids)
        assert december() == before


def test_listener_estimates_at_a_larger_scale(spark, small_dir):
    """Every estimate is within a tenth of the exact count, songs of few listeners included."""
    import os

    from pyspark.sql import functions as F

    from starforge.plans.music.jobs import approx_listeners_per_song_job
    from starforge.sources.tables import read_table

    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    exact = (read_table(spark, folder, "play_log").where("page = 'NextSong' and userId <> ''").groupBy("artist", "song")
             .agg(F.countDistinct("userId").alias("exact")))
    off = approx_listeners_per_song_job(spark, folder).join(exact, ["artist", "song"]).where("abs(approx_listeners - exact) > 0.1 * exact")
    assert off.count() == 0
