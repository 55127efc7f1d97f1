-- Names and gender from each user's first play, level from the last play.
WITH p AS (SELECT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT user_id,
       first_value(firstName) OVER w AS first_name,
       first_value(lastName) OVER w AS last_name,
       first_value(gender) OVER w AS gender,
       last_value(level) OVER w AS level
FROM p WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
