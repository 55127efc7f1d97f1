"""Profiling and checks on the raw arrivals inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators import profile, quality

ARRIVAL_NUMERIC = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir",
                   "i94visa", "count", "biryear", "admnum")


def missing_readings_by_city(readings: DataFrame) -> DataFrame:
    missing = readings.where(F.col("AverageTemperature").isNull())
    return missing.groupBy(F.col("Country").alias("country"), F.col("City").alias("city")).agg(
        F.count(F.lit(1)).alias("missing_count"))


def valid_readings_per_year(readings: DataFrame) -> DataFrame:
    measured = readings.where(F.col("AverageTemperature").isNotNull())
    return measured.groupBy(F.substring("dt", 1, 4).alias("year")).agg(F.count(F.lit(1)).alias("reading_count"))


def airport_region_rule(airports: DataFrame) -> DataFrame:
    """Airports whose region code starts with their country code (case-sensitive)."""
    rule = F.col("iso_country") == F.substring("iso_region", 1, 2)
    return quality.check_rule(airports, rule).select(
        F.col("total").cast("bigint"), F.col("matching").cast("bigint"), F.col("failing").cast("bigint"))


def demographic_city_group_sizes(demographics: DataFrame, groups: int = 5) -> DataFrame:
    return quality.check_group_size(demographics, ["state", "city"], limit=groups)


def duplicate_arrival_ids(raw: DataFrame) -> DataFrame:
    return quality.check_group_size(raw, ["cicid"], limit=1, drop_null_keys=True)


def column_summary(raw: DataFrame) -> DataFrame:
    return profile.describe_columns(raw, ARRIVAL_NUMERIC)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [profile.count_nulls(df, table=name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
