-- Arrival records per travel mode and visa category.
SELECT TRY_CAST(trunc(TRY_CAST(i94mode AS DOUBLE)) AS INTEGER) AS travel_mode, TRY_CAST(trunc(TRY_CAST(i94visa AS DOUBLE)) AS INTEGER) AS visa_code, count(*) AS record_count
FROM arrivals GROUP BY 1, 2
