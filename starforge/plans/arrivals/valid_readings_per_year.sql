-- Measured readings per year.
SELECT substr(dt, 1, 4) AS year, count(*) AS reading_count FROM city_temperatures
WHERE AverageTemperature IS NOT NULL GROUP BY 1
