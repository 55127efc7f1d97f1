-- One row per play line; ids from an exact title, first-seen artist name and duration lookup;
-- numbered by MD5 bucket of the row, then row order.
WITH artists AS (
  SELECT artist_id, artist_name AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_catalog)
  WHERE rn = 1),
songs AS (
  SELECT c.song_id, c.title, c.artist_id, CAST(c.duration AS DECIMAL(20,10)) AS duration, a.name
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog) c
  JOIN artists a USING (artist_id) WHERE c.rn = 1),
hit AS (
  SELECT title, name, duration, min({'song_id': song_id, 'artist_id': artist_id}) AS h
  FROM songs GROUP BY title, name, duration),
rows AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
         TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level,
         hit.h.song_id AS song_id, hit.h.artist_id AS artist_id, p.sessionId AS session_id, p.location,
         p.userAgent AS user_agent
  FROM play_log p
  LEFT JOIN hit ON p.song = hit.title AND p.artist = hit.name AND CAST(p.length AS DECIMAL(20,10)) = hit.duration
  WHERE p.page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(chr(31), CAST(epoch_ms(start_time) AS VARCHAR), CAST(user_id AS VARCHAR), level, song_id, artist_id, CAST(session_id AS VARCHAR), location, user_agent)), 1, 4))::INTEGER,
         start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST) AS INTEGER) AS songplay_id, *
FROM rows
