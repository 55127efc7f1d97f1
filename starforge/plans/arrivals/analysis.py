"""Tables and questions on top of the arrivals star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.refresh import read_refreshed, refresh_table

# Visitors by destination state, with the residents of its listed cities.
VISITORS_BY_STATE = """
WITH visits AS (
  SELECT us_address AS state_code, count(*) AS visitors, avg(age) AS mean_age
  FROM immigration_details WHERE travel_mode = :mode GROUP BY us_address),
cities AS (
  SELECT state_code, state, city, max(total_population) AS total_population, max(foreign_born) AS foreign_born
  FROM city_demographics GROUP BY state_code, state, city),
homes AS (SELECT state_code, sum(total_population) AS residents, sum(foreign_born) AS foreign_born FROM cities GROUP BY state_code)
SELECT visits.state_code, visitors, mean_age, residents, foreign_born
FROM visits LEFT JOIN homes ON visits.state_code = homes.state_code
"""


def daily_dashboard(fact: DataFrame, ports: DataFrame, modes: DataFrame) -> DataFrame:
    """Visitors, departures and mean stay per arrival day, port and travel mode.  Codes without a label keep their row."""
    stay = F.date_diff("departure_date", "arrival_date")
    daily = fact.groupBy("arrival_date", F.col("port").alias("port_code"), F.col("travel_mode").alias("mode_id")).agg(
        F.count("*").alias("visitors"), F.count("departure_date").alias("departed"), F.avg(F.when(stay >= 0, stay)).alias("mean_stay_days"))
    named = (daily.join(ports.groupBy("port_code").agg(F.min("port").alias("port")), "port_code", "left")
             .join(modes.groupBy("mode_id").agg(F.min("mode").alias("mode")), "mode_id", "left"))
    return named.select("arrival_date", "port_code", "port", "mode_id", "mode", "visitors", "departed", "mean_stay_days")


def refresh_dashboard(fact: DataFrame, ports: DataFrame, modes: DataFrame, root: str, day: dt.date | None = None) -> DataFrame:
    """Refresh the dashboard table at ``root``, or only one arrival ``day`` of it, and return the table as read back."""
    rows = daily_dashboard(fact if day is None else fact.where(F.col("arrival_date") == F.lit(day)), ports, modes)
    refresh_table(rows, root, "arrival_date", whole=day is None, value=day)
    return read_refreshed(fact.sparkSession, root, rows.schema, "arrival_date")
