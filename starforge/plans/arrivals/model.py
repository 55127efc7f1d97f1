"""Arrival fact, dimensions and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import from_day_offset, parse_compact_date, strip_text, to_number, whole_number_text
from starforge.operators.reshape import pivot_categories

# Format names of the label blocks used by the star.
COUNTRY_FORMAT = "i94cntyl"
PORT_FORMAT = "$i94prtl"
MODE_FORMAT = "i94model"
STATE_FORMAT = "i94addrl"
SAS_EPOCH = "1960-01-01"
# Population groups of the demographics file and their output columns.
GROUPS = {"Highland": "highland_population", "Lowland": "lowland_population", "Coastal": "coastal_population",
          "Riverine": "riverine_population", "Islander": "islander_population"}


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Records with a travel mode; day counts and compact date text become dates."""
    converted = {
        "arrdate": from_day_offset("arrdate", SAS_EPOCH),
        "depdate": from_day_offset("depdate", SAS_EPOCH),
        "dtadfile": parse_compact_date("dtadfile", "yyyyMMdd"),
        "dtaddto": parse_compact_date("dtaddto", "MMddyyyy"),
    }
    kept = raw.where(F.col("i94mode").isNotNull())
    return kept.select(*[converted[c].alias(c) if c in converted else F.col(c) for c in raw.columns])


def fact_arrivals(clean: DataFrame) -> DataFrame:
    """The published sixteen-column fact: ids as bigint, codes and age cut to int."""
    def whole(c, t):
        return F.col(c).try_cast(t)
    return clean.select(
        whole("cicid", "bigint").alias("cicid"), F.col("arrdate").alias("arrival_date"),
        F.col("depdate").alias("departure_date"), F.col("i94addr").alias("us_address"),
        whole("i94res", "int").alias("resident_country"), whole("i94cit", "int").alias("resident_city"),
        whole("i94mode", "int").alias("travel_mode"), F.col("i94port").alias("port"),
        whole("i94visa", "int").alias("visa_code"), whole("i94bir", "int").alias("age"),
        F.col("visatype").alias("visa_type"), F.col("biryear").alias("birth_year"), "gender",
        whole("admnum", "bigint").alias("admission_number"), "airline", F.col("fltno").alias("flight_number"))


def city_climate(readings: DataFrame) -> DataFrame:
    """Mean temperature and uncertainty per (city, country, latitude, longitude), over
    measured readings, each value read as single precision."""
    measured = readings.where(F.col("AverageTemperature").isNotNull())
    return measured.groupBy(
        F.col("City").alias("city"), F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"),
    ).agg(F.avg(F.col("AverageTemperature").try_cast("float")).alias("average_temperature"),
          F.avg(F.col("AverageTemperatureUncertainty").try_cast("float")).alias("average_uncertainty"))


def country_codes(labels: DataFrame) -> DataFrame:
    """Country lookup: numeric code and trimmed label."""
    return labels.where(F.col("format") == COUNTRY_FORMAT).select(
        to_number(strip_text("code"), "int").alias("country_code"), strip_text("label").alias("country"))


def port_codes(labels: DataFrame) -> DataFrame:
    return labels.where((F.col("format") == PORT_FORMAT) & F.col("label").isNotNull()).select(
        strip_text("code").alias("port_code"), strip_text("label").alias("port"))


def travel_modes(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("format") == MODE_FORMAT).select(
        to_number(strip_text("code"), "int").alias("mode_id"), strip_text("label").alias("mode"))


def state_codes(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("format") == STATE_FORMAT).select(
        strip_text("code").alias("state_code"), strip_text("label").alias("state"))


def dim_country(climate: DataFrame, labels: DataFrame) -> DataFrame:
    """Per country: unweighted mean of its city means and one pair of coordinates,
    joined to the country labels on label = upper(country)."""
    per_country = climate.groupBy("country").agg(
        F.avg(F.col("average_temperature").cast("float").cast("double")).alias("average_temperature"),
        F.min(F.struct("latitude", "longitude")).alias("__at"))
    codes = country_codes(labels)
    joined = per_country.join(codes.withColumnRenamed("country", "label"),
                              F.upper(per_country.country) == F.col("label"), "inner")
    return joined.select("country_code", "country", "average_temperature",
                         F.col("__at.latitude").alias("latitude"), F.col("__at.longitude").alias("longitude"))


def dim_city_demographics(raw: DataFrame) -> DataFrame:
    """One row per city version, integer measures cut toward zero, and all of the city's groups as columns.

    Rows of a city that disagree in a converted measure give one version each.
    """
    measures = {
        "median_age": "median_age", "average_household_size": "average_household_size",
        "total_population": "total_population", "male_population": "male_population",
        "female_population": "female_population", "foreign_born": "foreign_born",
        "veteran_population": "number_of_veterans",
    }
    typed = raw.select("state_code", "state", "city", *[to_number(src, "int").alias(out) for out, src in measures.items()],
                       "race", to_number("race_count", "int").alias("race_count"))
    groups = pivot_categories(typed, ["state", "city"], "race", "race_count", GROUPS).withColumnsRenamed({"state": "__state", "city": "__city"})
    versions = typed.select("state_code", "state", "city", *measures).distinct()
    same_city = F.col("state").eqNullSafe(F.col("__state")) & F.col("city").eqNullSafe(F.col("__city"))
    return versions.join(groups, same_city).drop("__state", "__city")


def arrivals_by_mode_visa(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.col("i94mode").try_cast("int").alias("travel_mode"),
                       F.col("i94visa").try_cast("int").alias("visa_code")).agg(
        F.count(F.lit(1)).alias("record_count"))


# Code checks: (check name, arrival column, label format, numeric).
CODE_CHECKS = (("port", "i94port", PORT_FORMAT, False), ("citizenship", "i94cit", COUNTRY_FORMAT, True),
               ("residence", "i94res", COUNTRY_FORMAT, True), ("mode", "i94mode", MODE_FORMAT, True),
               ("state", "i94addr", STATE_FORMAT, False))


def arrivals_code_orphans(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Codes used by arrivals with no label, counted per (check, code).

    One scan of the arrivals emits a (check, code) pair per checked column; uses
    are counted per distinct code with a partial aggregate, so only the small
    table of distinct codes meets the labels in the anti-join.
    """
    pairs = [F.struct(F.lit(check).alias("check"),
                      (whole_number_text(column) if numeric else F.col(column).cast("string")).alias("code"))
             for check, column, _fmt, numeric in CODE_CHECKS]
    used = (raw.select(F.explode(F.array(*pairs)).alias("u")).select("u.*")
               .where(F.col("code").isNotNull()))
    counted = used.groupBy("check", "code").agg(F.count(F.lit(1)).alias("record_count"))
    known_pairs = [F.when(F.col("format") == fmt, F.struct(
        F.lit(check).alias("check"),
        (whole_number_text(F.col("code")) if numeric else F.col("code")).alias("code")))
        for check, _column, fmt, numeric in CODE_CHECKS]
    known = (labels.select(F.explode(F.array(*known_pairs)).alias("k")).where(F.col("k").isNotNull())
                   .select("k.*").distinct())
    return counted.join(known, ["check", "code"], "left_anti")
