-- Visitors, departures and mean stay per arrival day, port and mode, with the labels of both codes.
WITH f AS (
-- The sixteen-column arrival fact.
WITH clean AS (SELECT "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", CAST(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrdate, "i94mode", "i94addr", CAST(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS DATE) AS depdate, "i94bir", "i94visa", "count", CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS dtadfile, "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, "gender", "insnum", "airline", "admnum", "fltno", "visatype"
FROM arrivals WHERE i94mode IS NOT NULL)
SELECT TRY_CAST(trunc(TRY_CAST(cicid AS DOUBLE)) AS BIGINT) AS cicid, arrdate AS arrival_date, depdate AS departure_date, i94addr AS us_address,
       TRY_CAST(trunc(TRY_CAST(i94res AS DOUBLE)) AS INTEGER) AS resident_country, TRY_CAST(trunc(TRY_CAST(i94cit AS DOUBLE)) AS INTEGER) AS resident_city, TRY_CAST(trunc(TRY_CAST(i94mode AS DOUBLE)) AS INTEGER) AS travel_mode,
       i94port AS port, TRY_CAST(trunc(TRY_CAST(i94visa AS DOUBLE)) AS INTEGER) AS visa_code, TRY_CAST(trunc(TRY_CAST(i94bir AS DOUBLE)) AS INTEGER) AS age, visatype AS visa_type,
       biryear AS birth_year, gender, TRY_CAST(trunc(TRY_CAST(admnum AS DOUBLE)) AS BIGINT) AS admission_number, airline, fltno AS flight_number
FROM clean
),
ports AS (SELECT port_code, min(port) AS port FROM (
-- Port lookup.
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
) GROUP BY port_code),
modes AS (SELECT mode_id, min(mode) AS mode FROM (
-- Travel-mode lookup.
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
) GROUP BY mode_id),
d AS (
  SELECT arrival_date, port AS port_code, travel_mode AS mode_id, count(*) AS visitors, count(departure_date) AS departed,
         avg(CASE WHEN departure_date >= arrival_date THEN date_diff('day', arrival_date, departure_date) END) AS mean_stay_days
  FROM f GROUP BY ALL)
SELECT arrival_date, port_code, port, mode_id, mode, visitors, departed, mean_stay_days
FROM d LEFT JOIN ports USING (port_code) LEFT JOIN modes USING (mode_id)
