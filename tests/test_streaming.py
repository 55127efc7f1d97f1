"""Streaming ingestion and the incremental star, on small made-up log files."""

import gzip
import os
import tempfile

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from starforge.plans.music import dimensions as D
from starforge.plans.music import facts as FX
from starforge.streaming import star_state
from starforge.streaming.ingest import ingest_new_files
from starforge.streaming.maintain import maintain_star_stream
from starforge.streaming.star_state import StarState, rowstore_load

from tests_support import COLUMNS, EVENTS, catalog_frame, log_frame, multiset, write_files


def test_ingest_is_exactly_once_across_reruns_and_late_files(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    names = sorted(EVENTS)
    write_files(f"{base}/src", names[:2])
    ingest_new_files(spark, f"{base}/src", f"{base}/staged", f"{base}/ckpt")
    ingest_new_files(spark, f"{base}/src", f"{base}/staged", f"{base}/ckpt")
    assert spark.read.parquet(f"{base}/staged").count() == 5
    write_files(f"{base}/src", names[2:])
    ingest_new_files(spark, f"{base}/src", f"{base}/staged", f"{base}/ckpt")
    staged = spark.read.parquet(f"{base}/staged").select(*COLUMNS).collect()
    assert multiset(staged) == multiset(log_frame(spark).collect())


def test_compressed_files_are_ingested_under_their_plain_names(spark):
    base = tempfile.mkdtemp(prefix="ingest-gz-")
    names = sorted(EVENTS)
    write_files(f"{base}/plain", names)
    write_files(f"{base}/src", names[:1])
    for name in names[1:]:
        os.makedirs(os.path.dirname(f"{base}/src/{name}"), exist_ok=True)
        with open(f"{base}/plain/{name}", "rb") as plain, gzip.open(f"{base}/src/{name}.gz", "wb") as packed:
            packed.write(plain.read())
    ingest_new_files(spark, f"{base}/src", f"{base}/staged", f"{base}/ckpt")
    assert multiset(spark.read.parquet(f"{base}/staged").select(*COLUMNS).collect()) == multiset(log_frame(spark).collect())


def test_star_does_not_depend_on_batching(spark):
    log, catalog = log_frame(spark), catalog_frame(spark)
    one_by_one = rowstore_load(log, catalog, tempfile.mkdtemp(prefix="star1-"), files_per_commit=1)
    all_at_once = rowstore_load(log, catalog, tempfile.mkdtemp(prefix="star3-"), files_per_commit=3)
    for name in ("users", "time", "songs", "artists"):
        assert multiset(one_by_one.tables()[name].collect()) == multiset(all_at_once.tables()[name].collect()), name
    plays = [t.drop("songplay_id") for t in (one_by_one.songplays(), all_at_once.songplays())]
    assert multiset(plays[0].collect()) == multiset(plays[1].collect())
    assert multiset(one_by_one.users().collect()) == multiset(D.dim_users_first_name_last_level(log).collect())
    expected = FX.fact_songplays_lookup(log, catalog).drop("songplay_id")
    assert multiset(plays[0].collect()) == multiset(expected.collect())
    ids = [r.songplay_id for r in one_by_one.songplays().collect()]
    assert sorted(ids) == list(range(1, 6))


def test_streamed_star_equals_the_batch_load_and_replays_are_skipped(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    write_files(f"{base}/src", sorted(EVENTS))
    log, catalog = log_frame(spark), catalog_frame(spark)
    streamed = maintain_star_stream(spark, f"{base}/src", catalog, f"{base}/star", f"{base}/ckpt")
    loaded = rowstore_load(log, catalog, f"{base}/batch")
    for name in ("users", "time", "songs", "artists"):
        assert multiset(streamed.tables()[name].collect()) == multiset(loaded.tables()[name].collect()), name
    state = StarState(spark, f"{base}/star")
    first = state.commits()[0]
    assert not state.apply(log.where(F.col("file_name").isin(list(first.files))), first.batch_id, first.files)
    assert state.songplays().count() == loaded.songplays().count() == 5


def test_songs_of_all_files_are_found_once_before_the_commits(spark, monkeypatch):
    looked_up = []
    real = StarState.find_songs
    monkeypatch.setattr(StarState, "find_songs", lambda self, log: looked_up.append(1) or real(self, log))
    state = rowstore_load(log_frame(spark), catalog_frame(spark), tempfile.mkdtemp(prefix="star-once-"))
    assert len(state.commits()) == len(EVENTS) > 1 and len(looked_up) == 1
    assert multiset(state.songplays().drop("songplay_id").collect()) == multiset(
        FX.fact_songplays_lookup(log_frame(spark), catalog_frame(spark)).drop("songplay_id").collect())


def test_a_batch_keeps_its_found_songs_and_numbers_them_from_there(spark):
    log, root = log_frame(spark), tempfile.mkdtemp(prefix="star-found-")
    state = StarState(spark, root)
    state.load_catalog(catalog_frame(spark))
    assert state.apply(log, 0)
    found = spark.read.parquet(f"{root}/batches/0/found")
    assert found.count() == state.songplays().count() == 5
    assert multiset(found.select("song_id", "sessionId").collect()) == multiset(state.songplays().select("song_id", "session_id").collect())
    assert state.committed_files() == set(EVENTS)


def test_a_commit_knows_its_last_id_without_reading_the_written_plays(spark, monkeypatch):
    log, root = log_frame(spark), tempfile.mkdtemp(prefix="star-last-id-")
    state = StarState(spark, root)
    state.load_catalog(catalog_frame(spark))
    read, real = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths: read.extend(paths) or real(self, *paths))
    names = sorted(EVENTS)
    assert state.apply(log.where(F.col("file_name") == names[0]), 0)
    # Made up for the test: a file without plays, with lines whose page is missing.
    assert state.apply(log.where(F.col("file_name") == names[1]).withColumn("page", F.lit(None).cast("string")), 1)
    assert state.apply(log.where(F.col("file_name").isin(names[2:])).unionAll(log.where(F.col("file_name") == names[0])), 2)
    assert not [path for path in read if path.endswith("/songplays")]
    ids = [{r.songplay_id for r in spark.read.parquet(f"{root}/batches/{i}/songplays").collect()} for i in range(3)]
    first, none, last = state.commits()
    assert ids[1] == set() and none.files == [names[1]] and none.max_songplay_id == first.max_songplay_id == max(ids[0])
    assert last.max_songplay_id == max(ids[2]) and sorted(ids[0] | ids[2]) == list(range(1, max(ids[2]) + 1))


def test_plays_with_found_songs_are_numbered_from_their_files_not_from_memory(spark, monkeypatch):
    plans, real = [], star_state.number_plays

    def numbered(found, start):
        plans.append(found._jdf.queryExecution().withCachedData().toString())
        return real(found, start)

    monkeypatch.setattr(star_state, "number_plays", numbered)
    rowstore_load(log_frame(spark), catalog_frame(spark), tempfile.mkdtemp(prefix="star-files-"))
    assert len(plans) == len(EVENTS) and not [plan for plan in plans if "InMemoryRelation" in plan]
