"""Hand-written cases for rules that the sample tables seldom touch; all rows are made up for the tests."""

import pytest

from starforge.plans.arrivals.model import dim_city_demographics
from starforge.plans.music.facts import lookup_plays, song_lookup_misses, song_lookup_table
from starforge.sources.value_labels import parse_value_labels
from starforge.specs import CITY_DEMOGRAPHICS_DDL, SONG_CATALOG_FILE_DDL

from tests_support import SONGS, log_frame


def test_only_first_seen_songs_match(spark):
    """Song S1 is issued again with another duration; plays of that length find nothing."""
    again = dict(SONGS[0], duration=111.0, file_path="song_data/C/1.json")
    catalog = spark.createDataFrame([*SONGS, again], SONG_CATALOG_FILE_DDL)
    lookup = song_lookup_table(catalog)
    assert sorted((r.song_id, float(r.duration)) for r in lookup.collect()) == [("S1", 200.5), ("S2", 180.0)]
    log = log_frame(spark).where("song = 'Song A'").limit(1)
    longer = log.withColumn("length", log.length * 0 + 111.0)
    assert [r.song_id for r in lookup_plays(log, lookup).collect()] == ["S1"]
    assert [r.song_id for r in lookup_plays(longer, lookup).collect()] == [None]
    assert [tuple(r) for r in song_lookup_misses(longer, catalog).collect()] == [("duration", 1)]


def test_every_version_of_a_city_has_all_groups(spark):
    """Town's rows disagree in the median age, so it has two versions, each with both groups."""
    base = dict(city="Town", state="North", male_population="5", female_population="6", total_population="11", number_of_veterans="1",
                foreign_born="2", average_household_size="2.6", state_code="NO")
    rows = [dict(base, median_age="33.8", race="Highland", race_count="7"), dict(base, median_age="35.1", race="Coastal", race_count="4"),
            dict(base, median_age="33.2", race="Coastal", race_count="4")]
    found = dim_city_demographics(spark.createDataFrame(rows, CITY_DEMOGRAPHICS_DDL)).collect()
    assert sorted((r.median_age, r.highland_population, r.coastal_population, r.islander_population) for r in found) == [(33, 7, 4, None), (35, 7, 4, None)]


@pytest.mark.parametrize("chunk_rows", [2, 100_000])
def test_comment_marks_do_not_overlap(spark, chunk_rows):
    lines = ["value a", "1 = one", "/*/", "2 = no", "value hidden", "3 = no", "/*/", "4 = four", "5 = five /* six", "7 = no", "*/ 8 = eight;", "/* x */ value b /*", "/*/ 9 = nine"]
    table = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    found = sorted((r.line_no, r.format, r.code, r.label) for r in parse_value_labels(table, chunk_rows).collect())
    assert found == [(2, "a", "1", "one"), (8, "a", "4", "four"), (9, "a", "5", "five"), (11, "a", "8", "eight"), (13, "b", "9", "nine")]


def test_a_rerun_replaces_what_readers_find(spark, small_dir):
    from starforge.operators.sinks import read_current
    from starforge.plans.music.jobs import dim_artists_job
    from starforge.session import job_dir
    first = dim_artists_job(spark, small_dir).count()
    dim_artists_job(spark, small_dir)
    assert read_current(spark, job_dir(spark, "dim_artists")).count() == first > 0
