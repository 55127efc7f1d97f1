"""Keyed session tables and dimension merges against their reference SQL."""

import pytest

from starforge.compare import multiset_diff
from starforge.plans.keyed import jobs as K
from starforge.plans.music import jobs as M
from starforge.plans.sql import reference_sql

CASES = {
    "consolidate_event_files": ("starforge.plans.keyed", K.consolidate_event_files_job),
    "session_item_lookup": ("starforge.plans.keyed", K.session_item_lookup_job),
    "user_session_playlist": ("starforge.plans.keyed", K.user_session_playlist_job),
    "song_listeners": ("starforge.plans.keyed", K.song_listeners_job),
    "keyed_rows_upsert": ("starforge.plans.keyed", K.keyed_rows_upsert_job),
    "keyed_tables_build": ("starforge.plans.keyed", K.keyed_tables_build_job),
    "songs_insert_ignore_merge": ("starforge.plans.music", M.songs_insert_ignore_merge_job),
    "users_level_upsert_merge": ("starforge.plans.music", M.users_level_upsert_merge_job),
}


def _check(spark, tables_dir, con, name):
    package, job = CASES[name]
    got = job(spark, tables_dir).collect()
    expected = con.execute(reference_sql(package, name)).fetchall()
    diff = multiset_diff(got, expected)
    assert diff is None, f"{name}: {diff}"


def test_playlist_is_in_item_order(spark, sf_dir):
    rows = K.user_session_playlist_job(spark, sf_dir).collect()
    items = [r.item_in_session for r in rows]
    assert items == sorted(items)


def test_replaying_a_merge_batch_changes_nothing(spark, sf_dir):
    from pyspark.sql import functions as F

    from starforge.plans.music import dimensions as D
    from starforge.plans.music import merges as MG
    from starforge.sources.tables import read_table
    log, catalog = read_table(spark, sf_dir, "play_log"), read_table(spark, sf_dir, "song_catalog")
    split = "log_data/2018/11/2018-11-16"
    users = D.dim_users_first_name_last_level(log.where(F.col("file_name") < split))
    batch = log.where(F.col("file_name") >= split)
    once = MG.merge_users(users, batch)
    twice = MG.merge_users(once, batch)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    songs = D.dim_songs_first_seen(catalog.where(F.col("file_path") < "song_data/M"))
    later = catalog.where(F.col("file_path") >= "song_data/M")
    merged = MG.merge_songs(songs, later)
    assert sorted(map(tuple, MG.merge_songs(merged, later).collect()), key=repr) == \
        sorted(map(tuple, merged.collect()), key=repr)


def test_upsert_leaves_out_rows_without_an_artist(spark):
    """Made-up lines: an empty artist counts like a null one, and the later file's row wins."""
    from starforge.plans.keyed.tables import keyed_rows_upsert
    rows = [("a.json", 1, "", 0), ("a.json", 2, None, 1), ("a.json", 3, "Band A", 2), ("b.json", 1, "Band B", 2), ("b.json", 2, "", 2)]
    log = spark.createDataFrame([(f, t, a, i, 5, "7", "Ann", None, "Song") for f, t, a, i in rows],
                                "file_name string, ts long, artist string, itemInSession long, sessionId long, userId string, firstName string, lastName string, song string")
    assert [tuple(r) for r in keyed_rows_upsert(log, "b.json").collect()] == [(7, 5, 2, "Band B", "Song", "Ann ")]
