-- Row counts and null keys of the five arrivals tables.
SELECT *, row_count > 0 AND null_keys = 0 AS passed FROM (
SELECT 'immigration_details' AS "table", count(*) AS row_count, count(*) FILTER (WHERE cicid IS NULL) AS null_keys FROM (
WITH clean AS (SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", CAST(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrdate, "i94mode", "i94addr", CAST(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS DATE) AS depdate, "i94bir", "i94visa", "count", CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS dtadfile, "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, "gender", "insnum", "airline", "admnum", "fltno", "visatype"
FROM arrivals WHERE i94mode IS NOT NULL)
SELECT TRY_CAST(trunc(TRY_CAST(cicid AS DOUBLE)) AS BIGINT) AS cicid, arrdate AS arrival_date, depdate AS departure_date, i94addr AS us_address,
       TRY_CAST(trunc(TRY_CAST(i94res AS DOUBLE)) AS INTEGER) AS resident_country, TRY_CAST(trunc(TRY_CAST(i94cit AS DOUBLE)) AS INTEGER) AS resident_city, TRY_CAST(trunc(TRY_CAST(i94mode AS DOUBLE)) AS INTEGER) AS travel_mode,
       i94port AS port, TRY_CAST(trunc(TRY_CAST(i94visa AS DOUBLE)) AS INTEGER) AS visa_code, TRY_CAST(trunc(TRY_CAST(i94bir AS DOUBLE)) AS INTEGER) AS age, visatype AS visa_type,
       biryear AS birth_year, gender, TRY_CAST(trunc(TRY_CAST(admnum AS DOUBLE)) AS BIGINT) AS admission_number, airline, fltno AS flight_number
FROM clean
)
UNION ALL
SELECT 'city_demographics' AS "table", count(*) AS row_count, count(*) FILTER (WHERE state IS NULL OR city IS NULL) AS null_keys FROM (
WITH t AS (
  SELECT state_code, state, city, TRY_CAST(trunc(TRY_CAST(median_age AS DOUBLE)) AS INTEGER) AS median_age, TRY_CAST(trunc(TRY_CAST(average_household_size AS DOUBLE)) AS INTEGER) AS average_household_size, TRY_CAST(trunc(TRY_CAST(total_population AS DOUBLE)) AS INTEGER) AS total_population, TRY_CAST(trunc(TRY_CAST(male_population AS DOUBLE)) AS INTEGER) AS male_population, TRY_CAST(trunc(TRY_CAST(female_population AS DOUBLE)) AS INTEGER) AS female_population, TRY_CAST(trunc(TRY_CAST(foreign_born AS DOUBLE)) AS INTEGER) AS foreign_born, TRY_CAST(trunc(TRY_CAST(number_of_veterans AS DOUBLE)) AS INTEGER) AS veteran_population, race, TRY_CAST(trunc(TRY_CAST(race_count AS DOUBLE)) AS INTEGER) AS rc
  FROM city_demographics)
SELECT state_code, state, city, median_age, average_household_size, total_population, male_population, female_population, foreign_born, veteran_population,
       max(rc) FILTER (WHERE race = 'Highland') AS highland_population, max(rc) FILTER (WHERE race = 'Lowland') AS lowland_population, max(rc) FILTER (WHERE race = 'Coastal') AS coastal_population, max(rc) FILTER (WHERE race = 'Riverine') AS riverine_population, max(rc) FILTER (WHERE race = 'Islander') AS islander_population
FROM t GROUP BY state_code, state, city, median_age, average_household_size, total_population, male_population, female_population, foreign_born, veteran_population
)
UNION ALL
SELECT 'country_details' AS "table", count(*) AS row_count, count(*) FILTER (WHERE country_code IS NULL) AS null_keys FROM (
WITH l AS (
  SELECT file_name, line_no, line,
         (length(line) - length(replace(line, '/*', ''))) // 2
           - (length(line) - length(replace(line, '*/', ''))) // 2 AS depth
  FROM label_lines),
o AS (
  SELECT *, coalesce(sum(depth) OVER (PARTITION BY file_name ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS open_before
  FROM l),
v AS (
  SELECT *, regexp_replace(
           CASE WHEN open_before THEN (CASE WHEN contains(line, '*/') THEN regexp_replace(line, '^.*?\*/', '') ELSE '' END)
                ELSE line END,
           '/\*.*?(\*/|$)', '', 'g') AS visible
  FROM o),
b AS (
  SELECT *, NULLIF(regexp_extract(visible, '^\s*(?i:value)\s+(\S+)', 1), '') AS opener FROM v),
c AS (
  SELECT *,
         count(opener) OVER (PARTITION BY file_name ORDER BY line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block,
         last_value(opener IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
  FROM b),
d AS (
  SELECT *,
         coalesce(sum(CASE WHEN contains(visible, ';') THEN 1 ELSE 0 END)
                    OVER (PARTITION BY file_name, block ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS closed_before
  FROM c),
e AS (
  SELECT format, line_no,
         trim(regexp_replace(trim(regexp_extract(visible, '^([^=]*)=(.*)$', 1), chr(32) || chr(9)), ';\s*$', ''), chr(32) || chr(9)) AS c1,
         trim(regexp_replace(trim(regexp_extract(visible, '^([^=]*)=(.*)$', 2), chr(32) || chr(9)), ';\s*$', ''), chr(32) || chr(9)) AS l1
  FROM d
  WHERE block > 0 AND opener IS NULL AND NOT closed_before AND regexp_matches(visible, '^([^=]*)=(.*)$')),
labels AS (
  SELECT format,
         trim(replace(regexp_replace(regexp_replace(c1, '^''(.*)''$', '\1'), '^"(.*)"$', '\1'), '''''', ''''), chr(32) || chr(9)) AS code,
         trim(replace(regexp_replace(regexp_replace(l1, '^''(.*)''$', '\1'), '^"(.*)"$', '\1'), '''''', ''''), chr(32) || chr(9)) AS label,
         CAST(line_no AS INTEGER) AS line_no
  FROM e)
, climate AS (
  SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
         avg(TRY_CAST(AverageTemperature AS FLOAT)) AS average_temperature,
         avg(TRY_CAST(AverageTemperatureUncertainty AS FLOAT)) AS average_uncertainty
  FROM city_temperatures WHERE AverageTemperature IS NOT NULL
  GROUP BY City, Country, Latitude, Longitude),
pc AS (
  SELECT country, avg(CAST(CAST(average_temperature AS FLOAT) AS DOUBLE)) AS average_temperature,
         min({'latitude': latitude, 'longitude': longitude}) AS at
  FROM climate GROUP BY country),
codes AS (
  SELECT TRY_CAST(trunc(TRY_CAST(trim(code, chr(32) || chr(9)) AS DOUBLE)) AS INTEGER) AS country_code, trim(label, ' 	') AS label FROM labels WHERE format = 'i94cntyl')
SELECT codes.country_code, pc.country, pc.average_temperature, pc.at.latitude AS latitude, pc.at.longitude AS longitude
FROM pc JOIN codes ON upper(pc.country) = codes.label
)
UNION ALL
SELECT 'port_codes' AS "table", count(*) AS row_count, count(*) FILTER (WHERE port_code IS NULL) AS null_keys FROM (
WITH l AS (
  SELECT file_name, line_no, line,
         (length(line) - length(replace(line, '/*', ''))) // 2
           - (length(line) - length(replace(line, '*/', ''))) // 2 AS depth
  FROM label_lines),
o AS (
  SELECT *, coalesce(sum(depth) OVER (PARTITION BY file_name ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS open_before
  FROM l),
v AS (
  SELECT *, regexp_replace(
           CASE WHEN open_before THEN (CASE WHEN contains(line, '*/') THEN regexp_replace(line, '^.*?\*/', '') ELSE '' END)
                ELSE line END,
           '/\*.*?(\*/|$)', '', 'g') AS visible
  FROM o),
b AS (
  SELECT *, NULLIF(regexp_extract(visible, '^\s*(?i:value)\s+(\S+)', 1), '') AS opener FROM v),
c AS (
  SELECT *,
         count(opener) OVER (PARTITION BY file_name ORDER BY line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block,
         last_value(opener IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
  FROM b),
d AS (
  SELECT *,
         coalesce(sum(CASE WHEN contains(visible, ';') THEN 1 ELSE 0 END)
                    OVER (PARTITION BY file_name, block ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS closed_before
  FROM c),
e AS (
  SELECT format, line_no,
         trim(regexp_replace(trim(regexp_extract(visible, '^([^=]*)=(.*)$', 1), chr(32) || chr(9)), ';\s*$', ''), chr(32) || chr(9)) AS c1,
         trim(regexp_replace(trim(regexp_extract(visible, '^([^=]*)=(.*)$', 2), chr(32) || chr(9)), ';\s*$', ''), chr(32) || chr(9)) AS l1
  FROM d
  WHERE block > 0 AND opener IS NULL AND NOT closed_before AND regexp_matches(visible, '^([^=]*)=(.*)$')),
labels AS (
  SELECT format,
         trim(replace(regexp_replace(regexp_replace(c1, '^''(.*)''$', '\1'), '^"(.*)"$', '\1'), '''''', ''''), chr(32) || chr(9)) AS code,
         trim(replace(regexp_replace(regexp_replace(l1, '^''(.*)''$', '\1'), '^"(.*)"$', '\1'), '''''', ''''), chr(32) || chr(9)) AS label,
         CAST(line_no AS INTEGER) AS line_no
  FROM e)
SELECT trim(code, ' 	') AS port_code, trim(label, ' 	') AS port FROM labels WHERE format = '$i94prtl' AND label IS NOT NULL
)
UNION ALL
SELECT 'immigration_modes' AS "table", count(*) AS row_count, count(*) FILTER (WHERE mode_id IS NULL) AS null_keys FROM (
WITH l AS (
  SELECT file_name, line_no, line,
         (length(line) - length(replace(line, '/*', ''))) // 2
           - (length(line) - length(replace(line, '*/', ''))) // 2 AS depth
  FROM label_lines),
o AS (
  SELECT *, coalesce(sum(depth) OVER (PARTITION BY file_name ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS open_before
  FROM l),
v AS (
  SELECT *, regexp_replace(
           CASE WHEN open_before THEN (CASE WHEN contains(line, '*/') THEN regexp_replace(line, '^.*?\*/', '') ELSE '' END)
                ELSE line END,
           '/\*.*?(\*/|$)', '', 'g') AS visible
  FROM o),
b AS (
  SELECT *, NULLIF(regexp_extract(visible, '^\s*(?i:value)\s+(\S+)', 1), '') AS opener FROM v),
c AS (
  SELECT *,
         count(opener) OVER (PARTITION BY file_name ORDER BY line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block,
         last_value(opener IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS format
  FROM b),
d AS (
  SELECT *,
         coalesce(sum(CASE WHEN contains(visible, ';') THEN 1 ELSE 0 END)
                    OVER (PARTITION BY file_name, block ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS closed_before
  FROM c),
e AS (
  SELECT format, line_no,
         trim(regexp_replace(trim(regexp_extract(visible, '^([^=]*)=(.*)$', 1), chr(32) || chr(9)), ';\s*$', ''), chr(32) || chr(9)) AS c1,
         trim(regexp_replace(trim(regexp_extract(visible, '^([^=]*)=(.*)$', 2), chr(32) || chr(9)), ';\s*$', ''), chr(32) || chr(9)) AS l1
  FROM d
  WHERE block > 0 AND opener IS NULL AND NOT closed_before AND regexp_matches(visible, '^([^=]*)=(.*)$')),
labels AS (
  SELECT format,
         trim(replace(regexp_replace(regexp_replace(c1, '^''(.*)''$', '\1'), '^"(.*)"$', '\1'), '''''', ''''), chr(32) || chr(9)) AS code,
         trim(replace(regexp_replace(regexp_replace(l1, '^''(.*)''$', '\1'), '^"(.*)"$', '\1'), '''''', ''''), chr(32) || chr(9)) AS label,
         CAST(line_no AS INTEGER) AS line_no
  FROM e)
SELECT TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS mode_id, trim(label, ' 	') AS mode FROM labels WHERE format = 'i94model'
)
)
