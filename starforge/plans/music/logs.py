"""Reports over the raw play log: duplicates, lateness, frequencies and listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import from_epoch_millis
from starforge.plans.music.common import plays

# Relative standard deviation asked of the listener sketch (4096 registers); 3 sigma is about 5%.
LISTENER_SKETCH_BITS = 12


def dedupe_play_log(log: DataFrame) -> DataFrame:
    """One row per logged event (sessionId, itemInSession); replayed lines collapse."""
    return log.dropDuplicates(["sessionId", "itemInSession"])


def value_frequencies(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value of ``column`` (sorting is left to the reader)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name)))


def page_frequencies(log: DataFrame) -> DataFrame:
    return value_frequencies(log, "page", "event_count")


def approx_listeners_per_song(log: DataFrame, sketch_bits: int = LISTENER_SKETCH_BITS) -> DataFrame:
    """Distinct listeners per (artist, song) estimated with HyperLogLog sketches, plus exact play counts.

    One shuffle with map-side partial sketches, whatever the skew of song popularity.
    """
    p = plays(log).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return p.groupBy("artist", "song").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", sketch_bits)).cast("double").alias("approx_listeners"),
        F.count(F.lit(1)).alias("play_count"))


def log_file_lateness(log: DataFrame) -> DataFrame:
    """Per daily file: lines, lines dated before or after the file's date, and the ts range."""
    file_date = F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")
    stamped = log.select("file_name", "ts", file_date.alias("file_date"))
    day = F.to_date(from_epoch_millis("ts"))
    return stamped.groupBy("file_name", "file_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(day < F.col("file_date")).alias("late_rows"),
        F.count_if(day > F.col("file_date")).alias("early_rows"),
        from_epoch_millis(F.min("ts")).alias("min_ts"),
        from_epoch_millis(F.max("ts")).alias("max_ts"))
