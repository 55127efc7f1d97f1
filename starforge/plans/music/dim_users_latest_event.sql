-- Attributes at each user's latest event of any kind, kept when that event is a play.
WITH e AS (SELECT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id FROM play_log),
m AS (SELECT user_id, max(ts) AS ts FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT DISTINCT e.user_id, e.firstName AS first_name, e.lastName AS last_name, e.gender, e.level
FROM e JOIN m ON e.user_id = m.user_id AND e.ts = m.ts
WHERE e.page = 'NextSong'
