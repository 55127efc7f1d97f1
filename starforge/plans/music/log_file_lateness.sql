-- Per daily file: line count, lines dated before or after the file's date, ts range.
WITH f AS (
  SELECT file_name, CAST(strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})-events', 1), '%Y-%m-%d') AS DATE)
           AS file_date, ts
  FROM play_log)
SELECT file_name, file_date, count(*) AS row_count,
       count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) < file_date) AS late_rows,
       count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) > file_date) AS early_rows,
       epoch_ms(min(ts)) AS min_ts, epoch_ms(max(ts)) AS max_ts
FROM f GROUP BY file_name, file_date
