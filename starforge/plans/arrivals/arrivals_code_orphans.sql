-- Codes used by arrivals with no label, counted per code.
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
, used AS (
  SELECT 'port' AS "check", CAST(i94port AS VARCHAR) AS code FROM arrivals WHERE i94port IS NOT NULL
  UNION ALL SELECT 'citizenship' AS "check", CASE WHEN TRY_CAST(i94cit AS DOUBLE) = floor(TRY_CAST(i94cit AS DOUBLE)) THEN CAST(CAST(TRY_CAST(i94cit AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(i94cit AS VARCHAR) END AS code FROM arrivals WHERE i94cit IS NOT NULL
  UNION ALL SELECT 'residence' AS "check", CASE WHEN TRY_CAST(i94res AS DOUBLE) = floor(TRY_CAST(i94res AS DOUBLE)) THEN CAST(CAST(TRY_CAST(i94res AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(i94res AS VARCHAR) END AS code FROM arrivals WHERE i94res IS NOT NULL
  UNION ALL SELECT 'mode' AS "check", CASE WHEN TRY_CAST(i94mode AS DOUBLE) = floor(TRY_CAST(i94mode AS DOUBLE)) THEN CAST(CAST(TRY_CAST(i94mode AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(i94mode AS VARCHAR) END AS code FROM arrivals WHERE i94mode IS NOT NULL
  UNION ALL SELECT 'state' AS "check", CAST(i94addr AS VARCHAR) AS code FROM arrivals WHERE i94addr IS NOT NULL),
known AS (
  SELECT 'port' AS "check", code AS code FROM labels WHERE format = '$i94prtl'
  UNION ALL SELECT 'citizenship' AS "check", CASE WHEN TRY_CAST(code AS DOUBLE) = floor(TRY_CAST(code AS DOUBLE)) THEN CAST(CAST(TRY_CAST(code AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(code AS VARCHAR) END AS code FROM labels WHERE format = 'i94cntyl'
  UNION ALL SELECT 'residence' AS "check", CASE WHEN TRY_CAST(code AS DOUBLE) = floor(TRY_CAST(code AS DOUBLE)) THEN CAST(CAST(TRY_CAST(code AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(code AS VARCHAR) END AS code FROM labels WHERE format = 'i94cntyl'
  UNION ALL SELECT 'mode' AS "check", CASE WHEN TRY_CAST(code AS DOUBLE) = floor(TRY_CAST(code AS DOUBLE)) THEN CAST(CAST(TRY_CAST(code AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR) ELSE CAST(code AS VARCHAR) END AS code FROM labels WHERE format = 'i94model'
  UNION ALL SELECT 'state' AS "check", code AS code FROM labels WHERE format = 'i94addrl')
SELECT u."check", u.code, count(*) AS record_count FROM used u
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k."check" = u."check" AND k.code = u.code)
GROUP BY u."check", u.code
