-- Runs of equal values over each user's successive plays, numbered in order.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession
  FROM play_log WHERE page = 'NextSong' AND userId <> ''),
f AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(firstName) OVER w IS NOT DISTINCT FROM firstName AND lag(lastName) OVER w IS NOT DISTINCT FROM lastName
                  AND lag(gender) OVER w IS NOT DISTINCT FROM gender AND lag(level) OVER w IS NOT DISTINCT FROM level THEN 0 ELSE 1 END AS fresh
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS version FROM f),
v AS (
  SELECT user_id, CAST(version AS INTEGER) AS version, any_value(firstName) AS first_name, any_value(lastName) AS last_name, any_value(gender) AS gender,
         any_value(level) AS level, make_timestamp(min(ts) * 1000) AS valid_from, count(*) AS plays
  FROM r GROUP BY user_id, version)
SELECT user_id, version, first_name, last_name, gender, level, valid_from, lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, plays
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY version)
