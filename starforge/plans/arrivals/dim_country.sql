-- Country dimension: mean of city means, one coordinate pair, joined to country labels.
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
