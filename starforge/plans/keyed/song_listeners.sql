-- Every user who played the first logged line's song.
WITH probe AS (
  SELECT sessionId, itemInSession, userId, song FROM play_log WHERE artist IS NOT NULL AND artist <> ''
  ORDER BY file_name, ts, sessionId, itemInSession LIMIT 1),
r AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.userId ORDER BY l.file_name DESC, l.ts DESC) AS rn
  FROM play_log l JOIN probe p ON l.song = p.song
  WHERE l.artist IS NOT NULL AND l.artist <> '')
SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS "user" FROM r WHERE rn = 1
