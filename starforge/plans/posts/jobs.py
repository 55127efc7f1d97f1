"""Runnable post jobs over the raw tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.reshape import patch_cells
from starforge.operators.sinks import CSV_NULL, write_csv
from starforge.plans.posts import reports as R
from starforge.plans.posts import wrangle as W
from starforge.session import ensure_utc, fresh_dir
from starforge.sources.files import scan_csv, scan_json_lines, scan_tsv
from starforge.sources.tables import read_table
from starforge.specs import IMAGE_PREDICTIONS_DDL, POST_ARCHIVE_DDL, POST_COUNTERS_DDL

CLEAN_POSTS_DDL = ("tweet_id BIGINT, timestamp TIMESTAMP, source STRING, text STRING, rating_numerator INT, "
                   "rating_denominator INT, name STRING, stage STRING")
POST_MASTER_DDL = ("Tweet_Id BIGINT, Timestamp TIMESTAMP, Source STRING, Text STRING, Rating_Numerator INT, "
                   "Rating_Denominator INT, Dog_Name STRING, Dog_Stage STRING, Retweets BIGINT, Likes BIGINT, "
                   "Image_URL STRING, Image_Number INT, Dog_Breed STRING, Breed_Prediction_Confidence DOUBLE")


def master_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    archive = read_table(spark, tables_dir, "post_archive")
    return W.post_master(W.clean_posts(archive), read_table(spark, tables_dir, "post_counters"),
                         read_table(spark, tables_dir, "image_predictions"))


# ---- raw-file jobs -------------------------------------------------------------

def clean_posts_from_csv(spark: SparkSession, archive_csv: str, out: str, source_null: str | None = None) -> DataFrame:
    """Read the archive CSV (quoted multi-line text), clean it, write the result as CSV and read it back.

    ``source_null`` is the text that marks a null in the archive (by default an empty field).
    """
    ensure_utc(spark)
    archive = scan_csv(spark, archive_csv, POST_ARCHIVE_DDL, multiline=True, null_value=source_null)
    write_csv(W.clean_posts(archive), out)
    return scan_csv(spark, out, CLEAN_POSTS_DDL, multiline=True, null_value=CSV_NULL)


def post_master_from_files(spark: SparkSession, archive_csv: str, predictions_tsv: str, counters_json: str,
                           out: str, source_null: str | None = None) -> DataFrame:
    """Archive CSV, predictions TSV and counters JSON lines to the master table, written as headed CSV."""
    ensure_utc(spark)
    archive = scan_csv(spark, archive_csv, POST_ARCHIVE_DDL, multiline=True, null_value=source_null)
    predictions = scan_tsv(spark, predictions_tsv, IMAGE_PREDICTIONS_DDL, null_value=source_null)
    counters = scan_json_lines(spark, counters_json, POST_COUNTERS_DDL)
    write_csv(W.post_master(W.clean_posts(archive), counters, predictions), out)
    return scan_csv(spark, out, POST_MASTER_DDL, multiline=True, null_value=CSV_NULL)


def corrected_posts(spark: SparkSession, archive: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply (tweet_id, column, value, seq) cell corrections to the archive."""
    return patch_cells(archive, "tweet_id", corrections)


# ---- table jobs ------------------------------------------------------------------

def clean_posts_job(spark, tables_dir):
    """Original posts with names, time, source and stage fixed (from the table)."""
    ensure_utc(spark)
    return W.clean_posts(read_table(spark, tables_dir, "post_archive"))


def post_stage_rows_job(spark, tables_dir):
    """One row per original post and life stage it carries."""
    return W.post_stages(read_table(spark, tables_dir, "post_archive"))


def post_master_job(spark, tables_dir):
    """The master post table, written as CSV and read back."""
    master = master_from_tables(spark, tables_dir)
    out = fresh_dir(spark, "post_master")
    write_csv(master, out)
    return scan_csv(spark, out, POST_MASTER_DDL, multiline=True, null_value=CSV_NULL)


def top_breeds_job(spark, tables_dir):
    """The ten most frequent predicted breeds, without 'Unknown'."""
    return R.top_breeds(master_from_tables(spark, tables_dir))


def stage_counts_job(spark, tables_dir):
    """Posts per life stage, without 'None'."""
    return R.stage_counts(master_from_tables(spark, tables_dir))


def most_confident_named_job(spark, tables_dir):
    """The twenty named posts with the most confident breed prediction."""
    return R.most_confident_named(master_from_tables(spark, tables_dir))


def top_breed_engagement_job(spark, tables_dir):
    """Mean reposts and likes of the ten most frequent breeds."""
    return R.top_breed_engagement(master_from_tables(spark, tables_dir))


def stage_engagement_job(spark, tables_dir):
    """Mean reposts and likes per life stage."""
    return R.stage_engagement(master_from_tables(spark, tables_dir))


def source_engagement_job(spark, tables_dir):
    """Post count and mean reposts and likes per posting source."""
    return R.source_engagement(master_from_tables(spark, tables_dir))


def stage_shares_job(spark, tables_dir):
    """Share of posts per life stage."""
    return R.stage_shares(master_from_tables(spark, tables_dir))


def likes_reposts_correlation_job(spark, tables_dir):
    """Correlation of likes and reposts over complete pairs."""
    return R.likes_reposts_correlation(master_from_tables(spark, tables_dir))


def post_sample_job(spark, tables_dir, n: int = 5, seed: str = "42"):
    """A reproducible sample of master posts (smallest MD5 of id and seed)."""
    return R.post_sample(master_from_tables(spark, tables_dir), n, seed)


def missing_counters_job(spark, tables_dir):
    """Posts with no engagement counters."""
    return R.missing_counters(read_table(spark, tables_dir, "post_archive"),
                              read_table(spark, tables_dir, "post_counters"))


def multi_stage_posts_job(spark, tables_dir):
    """Posts carrying more than one stage flag."""
    return R.multi_stage_posts(read_table(spark, tables_dir, "post_archive"))


def stage_melt_reconciliation_job(spark, tables_dir):
    """Stage counts before and after collapsing the stage columns."""
    return R.stage_melt_reconciliation(read_table(spark, tables_dir, "post_archive"))


def column_profile_job(spark, tables_dir):
    """Each archive column's type and non-null count."""
    return R.column_profile(read_table(spark, tables_dir, "post_archive"))
