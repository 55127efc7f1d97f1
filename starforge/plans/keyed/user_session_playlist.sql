-- Songs of the first logged line's user and session, in item order.
WITH probe AS (
  SELECT sessionId, itemInSession, userId, song FROM play_log WHERE artist IS NOT NULL AND artist <> ''
  ORDER BY file_name, ts, sessionId, itemInSession LIMIT 1),
r AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.itemInSession ORDER BY l.file_name DESC, l.ts DESC) AS rn
  FROM play_log l JOIN probe p ON l.userId = p.userId AND l.sessionId = p.sessionId
  WHERE l.artist IS NOT NULL AND l.artist <> '')
SELECT itemInSession AS item_in_session, artist AS artist_name, song AS song_title, coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS "user"
FROM r WHERE rn = 1 ORDER BY item_in_session
