-- Distinct users per day and per seven days, by counting them anew for each day.
WITH a AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM play_log WHERE userId <> ''),
n AS (SELECT userId, min(day) AS day FROM a GROUP BY userId),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT day, (SELECT count(*) FROM a WHERE a.day = c.day) AS active_users,
       (SELECT count(DISTINCT userId) FROM a WHERE a.day BETWEEN c.day - 6 AND c.day) AS active_users_7d,
       (SELECT count(*) FROM n WHERE n.day = c.day) AS new_users
FROM c
