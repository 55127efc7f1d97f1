"""Physical-plan checks: no Python evaluation, no Cartesian products, pushed filters,
and no single-partition step over a whole table."""

import contextlib
import io

import pytest

from starforge.plans.arrivals import jobs as A
from starforge.plans.keyed import tables as KT
from starforge.plans.music import dimensions as D
from starforge.plans.music import facts as FX
from starforge.plans.posts import jobs as P
from starforge.sources.tables import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


def frames(spark, tables_dir):
    log = read_table(spark, tables_dir, "play_log")
    catalog = read_table(spark, tables_dir, "song_catalog")
    return {
        "fact_songplays": FX.fact_songplays(log, catalog),
        "fact_songplays_lookup": FX.fact_songplays_lookup(log, catalog),
        "fact_songplays_hashed": FX.fact_songplays_hashed(log, catalog),
        "dim_users": D.dim_users(log),
        "dim_artists": D.dim_artists(catalog),
        "dim_users_first_name_last_level": D.dim_users_first_name_last_level(log),
        "user_library": KT.user_library(log),
        "post_master": P.master_from_tables(spark, tables_dir),
        "arrivals_code_orphans": A.arrivals_code_orphans_job(spark, tables_dir),
        "parse_value_labels": A.parse_value_labels_job(spark, tables_dir),
    }


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    # Spark cuts long column lists out of plans by default.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield {name: plan_of(df) for name, df in frames(spark, small_dir).items()}
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", ["fact_songplays", "fact_songplays_lookup", "fact_songplays_hashed", "dim_users",
                                  "dim_artists", "dim_users_first_name_last_level", "user_library", "post_master",
                                  "arrivals_code_orphans", "parse_value_labels"])
def test_no_python_and_no_cartesian_product(plans, name):
    physical = plans[name].split("== Physical Plan ==")[1]
    assert not [word for word in FORBIDDEN if word in physical]


def test_plays_filter_reaches_the_scan(plans):
    physical = plans["dim_users"].split("== Physical Plan ==")[1]
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in physical


def test_scans_read_only_needed_columns(plans):
    import re
    physical = plans["dim_artists"].split("== Physical Plan ==")[1]
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", physical)
    assert schemas
    for unused in ("title", "duration", "year", "num_songs", "file_path"):
        assert all(f"{unused}:" not in schema for schema in schemas), unused


def test_only_small_tables_meet_in_one_partition(plans):
    # Dense ids gather only the per-bucket size table (at most 65,536 rows per piece
    # level) into one partition; the label parser only its per-chunk totals.
    for name in ("fact_songplays", "fact_songplays_lookup"):
        physical = plans[name].split("== Physical Plan ==")[1]
        assert physical.count("SinglePartition") == 1
    labels = plans["parse_value_labels"].split("== Physical Plan ==")[1]
    assert "Window" in labels and labels.count("SinglePartition") == 0
