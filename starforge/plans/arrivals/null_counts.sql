-- Null values per column of the arrival and temperature sources.
SELECT 'arrivals' AS "table", 'cicid' AS "column", count(*) - count("cicid") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94yr' AS "column", count(*) - count("i94yr") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94mon' AS "column", count(*) - count("i94mon") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94cit' AS "column", count(*) - count("i94cit") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94res' AS "column", count(*) - count("i94res") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94port' AS "column", count(*) - count("i94port") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'arrdate' AS "column", count(*) - count("arrdate") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94mode' AS "column", count(*) - count("i94mode") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94addr' AS "column", count(*) - count("i94addr") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'depdate' AS "column", count(*) - count("depdate") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94bir' AS "column", count(*) - count("i94bir") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'i94visa' AS "column", count(*) - count("i94visa") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'count' AS "column", count(*) - count("count") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'dtadfile' AS "column", count(*) - count("dtadfile") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'visapost' AS "column", count(*) - count("visapost") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'occup' AS "column", count(*) - count("occup") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'entdepa' AS "column", count(*) - count("entdepa") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'entdepd' AS "column", count(*) - count("entdepd") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'entdepu' AS "column", count(*) - count("entdepu") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'matflag' AS "column", count(*) - count("matflag") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'biryear' AS "column", count(*) - count("biryear") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'dtaddto' AS "column", count(*) - count("dtaddto") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'gender' AS "column", count(*) - count("gender") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'insnum' AS "column", count(*) - count("insnum") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'airline' AS "column", count(*) - count("airline") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'admnum' AS "column", count(*) - count("admnum") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'fltno' AS "column", count(*) - count("fltno") AS null_count FROM arrivals
UNION ALL
SELECT 'arrivals' AS "table", 'visatype' AS "column", count(*) - count("visatype") AS null_count FROM arrivals
UNION ALL
SELECT 'city_temperatures' AS "table", 'dt' AS "column", count(*) - count("dt") AS null_count FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS "table", 'AverageTemperature' AS "column", count(*) - count("AverageTemperature") AS null_count FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS "table", 'AverageTemperatureUncertainty' AS "column", count(*) - count("AverageTemperatureUncertainty") AS null_count FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS "table", 'City' AS "column", count(*) - count("City") AS null_count FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS "table", 'Country' AS "column", count(*) - count("Country") AS null_count FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS "table", 'Latitude' AS "column", count(*) - count("Latitude") AS null_count FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS "table", 'Longitude' AS "column", count(*) - count("Longitude") AS null_count FROM city_temperatures
