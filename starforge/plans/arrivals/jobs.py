"""Runnable arrivals jobs over the raw tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import quality
from starforge.operators.sinks import current_version, publish_version, write_parquet
from starforge.plans.arrivals import analysis as N
from starforge.plans.arrivals import checks as C
from starforge.plans.arrivals import model as M
from starforge.session import ensure_utc, fresh_dir, job_dir
from starforge.sources.tables import read_table
from starforge.sources.views import answer_sql, preview_tables, publish_tables
from starforge.sources.value_labels import parse_value_labels

STAR_NAME = "arrivals_star"
# Written table name, key columns, for each table of the arrivals star.
STAR_TABLES = {
    "immigration_details": ("cicid",),
    "city_demographics": ("state", "city"),
    "country_details": ("country_code",),
    "port_codes": ("port_code",),
    "immigration_modes": ("mode_id",),
}


def _t(spark, tables_dir, name):
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def labels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_value_labels(_t(spark, tables_dir, "label_lines"))


def arrivals_star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    labels = labels_from_tables(spark, tables_dir)
    climate = M.city_climate(_t(spark, tables_dir, "city_temperatures"))
    return {
        "immigration_details": M.fact_arrivals(M.clean_arrivals(_t(spark, tables_dir, "arrivals"))),
        "city_demographics": M.dim_city_demographics(_t(spark, tables_dir, "city_demographics")),
        "country_details": M.dim_country(climate, labels),
        "port_codes": M.port_codes(labels),
        "immigration_modes": M.travel_modes(labels),
    }


def arrivals_star_build(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Overwrite each table as Parquet under ``out``, read it back and check rows and null keys."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        write_parquet(df, path)
        check = quality.check_key_present(spark.read.parquet(path), STAR_TABLES[name])
        parts.append(check.select(F.lit(name).alias("table"), "row_count", "null_keys", "passed"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def published_star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Build the star as the new version under its name; returns its checks and the folder readers now find."""
    out, root = fresh_dir(spark, STAR_NAME), job_dir(spark, STAR_NAME)
    result = arrivals_star_build(arrivals_star_tables(spark, tables_dir), out)
    publish_version(spark, root, out)
    return result, current_version(spark, root)


def arrivals_star_build_job(spark, tables_dir):
    """The whole arrivals job: five tables written, read back and checked."""
    result, _ = published_star(spark, tables_dir)
    return result


def parse_value_labels_job(spark, tables_dir):
    """Every entry of every value block of the code-label file."""
    return labels_from_tables(spark, tables_dir)


def dim_country_codes_job(spark, tables_dir):
    """Country lookup from the label file."""
    return M.country_codes(labels_from_tables(spark, tables_dir))


def dim_port_codes_job(spark, tables_dir):
    """Port lookup from the label file."""
    return M.port_codes(labels_from_tables(spark, tables_dir))


def dim_state_codes_job(spark, tables_dir):
    """State lookup from the label file."""
    return M.state_codes(labels_from_tables(spark, tables_dir))


def dim_travel_modes_job(spark, tables_dir):
    """Travel-mode lookup from the label file."""
    return M.travel_modes(labels_from_tables(spark, tables_dir))


def clean_arrivals_job(spark, tables_dir):
    """Arrival records with a travel mode, dates converted."""
    return M.clean_arrivals(_t(spark, tables_dir, "arrivals"))


def fact_arrivals_job(spark, tables_dir):
    """The sixteen-column arrival fact."""
    return M.fact_arrivals(M.clean_arrivals(_t(spark, tables_dir, "arrivals")))


def city_climate_job(spark, tables_dir):
    """Mean temperature and uncertainty per city and location."""
    return M.city_climate(_t(spark, tables_dir, "city_temperatures"))


def dim_country_job(spark, tables_dir):
    """Country dimension: mean of city means, coordinates and label code."""
    return M.dim_country(M.city_climate(_t(spark, tables_dir, "city_temperatures")),
                         labels_from_tables(spark, tables_dir))


def dim_city_demographics_job(spark, tables_dir):
    """One row per city version with integer measures and group columns."""
    return M.dim_city_demographics(_t(spark, tables_dir, "city_demographics"))


def arrivals_by_mode_visa_job(spark, tables_dir):
    """Arrival records per travel mode and visa category."""
    return M.arrivals_by_mode_visa(_t(spark, tables_dir, "arrivals"))


def arrivals_code_orphans_job(spark, tables_dir):
    """Codes used by arrivals that have no label."""
    return M.arrivals_code_orphans(_t(spark, tables_dir, "arrivals"), labels_from_tables(spark, tables_dir))


def missing_readings_by_city_job(spark, tables_dir):
    """Cities by number of missing temperature readings."""
    return C.missing_readings_by_city(_t(spark, tables_dir, "city_temperatures"))


def valid_readings_per_year_job(spark, tables_dir):
    """Measured temperature readings per year."""
    return C.valid_readings_per_year(_t(spark, tables_dir, "city_temperatures"))


def airport_region_rule_job(spark, tables_dir):
    """Airports whose region code starts with their country code."""
    return C.airport_region_rule(_t(spark, tables_dir, "airports"))


def demographic_city_group_sizes_job(spark, tables_dir):
    """Cities with more demographic rows than groups."""
    return C.demographic_city_group_sizes(_t(spark, tables_dir, "city_demographics"))


def duplicate_arrival_ids_job(spark, tables_dir):
    """Arrival ids occurring more than once."""
    return C.duplicate_arrival_ids(_t(spark, tables_dir, "arrivals"))


def column_summary_job(spark, tables_dir):
    """Count, mean, deviation, minimum and maximum of the numeric arrival columns."""
    return C.column_summary(_t(spark, tables_dir, "arrivals"))


def null_counts_job(spark, tables_dir):
    """Null values per column of the arrival and temperature sources."""
    return C.null_counts({"arrivals": _t(spark, tables_dir, "arrivals"),
                          "city_temperatures": _t(spark, tables_dir, "city_temperatures")})


def arrivals_star_sql_job(spark, tables_dir, text: str = N.VISITORS_BY_STATE, parameters: dict | None = None):
    """Build the star, publish its tables by name, save a preview of each and answer SQL text over them.

    The default question counts visitors and residents per destination state for travel mode 1.
    """
    _, folder = published_star(spark, tables_dir)
    names = list(STAR_TABLES)
    publish_tables(spark, folder, names)
    write_parquet(preview_tables(spark, names), f"{folder}/_preview")
    return answer_sql(spark, text, {"mode": 1} if parameters is None else parameters)


def arrivals_daily_dashboard_job(spark, tables_dir, day=None):
    """Refresh the daily dashboard, or one ``day`` of it, and read the table back."""
    labels = labels_from_tables(spark, tables_dir)
    fact = M.fact_arrivals(M.clean_arrivals(_t(spark, tables_dir, "arrivals")))
    return N.refresh_dashboard(fact, M.port_codes(labels), M.travel_modes(labels), job_dir(spark, "arrivals_daily_dashboard"), day)
