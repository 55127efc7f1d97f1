-- Cities by number of missing readings.
SELECT Country AS country, City AS city, count(*) AS missing_count FROM city_temperatures
WHERE AverageTemperature IS NULL GROUP BY Country, City
