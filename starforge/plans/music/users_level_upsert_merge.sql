-- Users of the early files merged with later plays: target names kept, level from the last batch play.
WITH p AS (
  SELECT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id FROM play_log WHERE page = 'NextSong'),
t AS (
  SELECT DISTINCT user_id, first_value(firstName) OVER w AS first_name, first_value(lastName) OVER w AS last_name,
         first_value(gender) OVER w AS gender, last_value(level) OVER w AS level
  FROM p WHERE user_id IS NOT NULL AND file_name < 'log_data/2018/11/2018-11-16'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
b AS (
  SELECT DISTINCT user_id, first_value(firstName) OVER w AS first_name, first_value(lastName) OVER w AS last_name,
         first_value(gender) OVER w AS gender, last_value(level) OVER w AS level
  FROM p WHERE user_id IS NOT NULL AND file_name >= 'log_data/2018/11/2018-11-16'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT coalesce(t.user_id, b.user_id) AS user_id,
       CASE WHEN t.user_id IS NOT NULL THEN t.first_name ELSE b.first_name END AS first_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.last_name ELSE b.last_name END AS last_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.gender ELSE b.gender END AS gender,
       CASE WHEN b.user_id IS NOT NULL THEN b.level ELSE t.level END AS level
FROM t FULL OUTER JOIN b ON t.user_id = b.user_id
