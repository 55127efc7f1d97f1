-- One row per city version with integer measures and all of the city's groups as columns.
WITH t AS (
  SELECT state_code, state, city, TRY_CAST(trunc(TRY_CAST(median_age AS DOUBLE)) AS INTEGER) AS median_age, TRY_CAST(trunc(TRY_CAST(average_household_size AS DOUBLE)) AS INTEGER) AS average_household_size, TRY_CAST(trunc(TRY_CAST(total_population AS DOUBLE)) AS INTEGER) AS total_population, TRY_CAST(trunc(TRY_CAST(male_population AS DOUBLE)) AS INTEGER) AS male_population, TRY_CAST(trunc(TRY_CAST(female_population AS DOUBLE)) AS INTEGER) AS female_population, TRY_CAST(trunc(TRY_CAST(foreign_born AS DOUBLE)) AS INTEGER) AS foreign_born, TRY_CAST(trunc(TRY_CAST(number_of_veterans AS DOUBLE)) AS INTEGER) AS veteran_population, race, TRY_CAST(trunc(TRY_CAST(race_count AS DOUBLE)) AS INTEGER) AS rc
  FROM city_demographics),
v AS (SELECT DISTINCT * EXCLUDE (race, rc) FROM t),
g AS (
  SELECT state, city, max(rc) FILTER (WHERE race = 'Highland') AS highland_population,
         max(rc) FILTER (WHERE race = 'Lowland') AS lowland_population, max(rc) FILTER (WHERE race = 'Coastal') AS coastal_population,
         max(rc) FILTER (WHERE race = 'Riverine') AS riverine_population, max(rc) FILTER (WHERE race = 'Islander') AS islander_population
  FROM t GROUP BY state, city)
SELECT v.*, g.* EXCLUDE (state, city)
FROM v JOIN g ON v.state IS NOT DISTINCT FROM g.state AND v.city IS NOT DISTINCT FROM g.city
