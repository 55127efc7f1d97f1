-- Artist, song and length at the first logged line's session and item.
WITH probe AS (
  SELECT sessionId, itemInSession, userId, song FROM play_log WHERE artist IS NOT NULL AND artist <> ''
  ORDER BY file_name, ts, sessionId, itemInSession LIMIT 1),
r AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.sessionId, l.itemInSession ORDER BY l.file_name DESC, l.ts DESC) AS rn
  FROM play_log l JOIN probe p ON l.sessionId = p.sessionId AND l.itemInSession = p.itemInSession
  WHERE l.artist IS NOT NULL AND l.artist <> '')
SELECT sessionId AS session_id, itemInSession AS item_in_session, artist AS artist_name, song AS song_title,
       length AS song_length
FROM r WHERE rn = 1
