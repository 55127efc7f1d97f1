-- Attributes on each user's latest play; ties survive.
WITH p AS (SELECT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id FROM play_log WHERE page = 'NextSong'),
m AS (SELECT user_id, max(ts) AS ts FROM p WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT DISTINCT p.user_id, p.firstName AS first_name, p.lastName AS last_name, p.gender, p.level
FROM p JOIN m ON p.user_id = m.user_id AND p.ts = m.ts
