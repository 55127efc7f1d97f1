-- Count, mean, sample deviation, minimum and maximum of each numeric arrival column.
SELECT 'cicid' AS "column", count("cicid") AS count, avg("cicid") AS mean, stddev_samp("cicid") AS stddev, min("cicid") AS min, max("cicid") AS max FROM arrivals
UNION ALL
SELECT 'i94yr' AS "column", count("i94yr") AS count, avg("i94yr") AS mean, stddev_samp("i94yr") AS stddev, min("i94yr") AS min, max("i94yr") AS max FROM arrivals
UNION ALL
SELECT 'i94mon' AS "column", count("i94mon") AS count, avg("i94mon") AS mean, stddev_samp("i94mon") AS stddev, min("i94mon") AS min, max("i94mon") AS max FROM arrivals
UNION ALL
SELECT 'i94cit' AS "column", count("i94cit") AS count, avg("i94cit") AS mean, stddev_samp("i94cit") AS stddev, min("i94cit") AS min, max("i94cit") AS max FROM arrivals
UNION ALL
SELECT 'i94res' AS "column", count("i94res") AS count, avg("i94res") AS mean, stddev_samp("i94res") AS stddev, min("i94res") AS min, max("i94res") AS max FROM arrivals
UNION ALL
SELECT 'arrdate' AS "column", count("arrdate") AS count, avg("arrdate") AS mean, stddev_samp("arrdate") AS stddev, min("arrdate") AS min, max("arrdate") AS max FROM arrivals
UNION ALL
SELECT 'i94mode' AS "column", count("i94mode") AS count, avg("i94mode") AS mean, stddev_samp("i94mode") AS stddev, min("i94mode") AS min, max("i94mode") AS max FROM arrivals
UNION ALL
SELECT 'depdate' AS "column", count("depdate") AS count, avg("depdate") AS mean, stddev_samp("depdate") AS stddev, min("depdate") AS min, max("depdate") AS max FROM arrivals
UNION ALL
SELECT 'i94bir' AS "column", count("i94bir") AS count, avg("i94bir") AS mean, stddev_samp("i94bir") AS stddev, min("i94bir") AS min, max("i94bir") AS max FROM arrivals
UNION ALL
SELECT 'i94visa' AS "column", count("i94visa") AS count, avg("i94visa") AS mean, stddev_samp("i94visa") AS stddev, min("i94visa") AS min, max("i94visa") AS max FROM arrivals
UNION ALL
SELECT 'count' AS "column", count("count") AS count, avg("count") AS mean, stddev_samp("count") AS stddev, min("count") AS min, max("count") AS max FROM arrivals
UNION ALL
SELECT 'biryear' AS "column", count("biryear") AS count, avg("biryear") AS mean, stddev_samp("biryear") AS stddev, min("biryear") AS min, max("biryear") AS max FROM arrivals
UNION ALL
SELECT 'admnum' AS "column", count("admnum") AS count, avg("admnum") AS mean, stddev_samp("admnum") AS stddev, min("admnum") AS min, max("admnum") AS max FROM arrivals
