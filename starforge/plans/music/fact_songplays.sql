-- Distinct inner matches on exact title and artist, numbered by MD5 bucket of the row, then row order.
WITH m AS (
  SELECT DISTINCT epoch_ms(p.ts) AS start_time, TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level,
         s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
         CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
  FROM play_log p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
  WHERE p.page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(chr(31), CAST(epoch_ms(start_time) AS VARCHAR), CAST(user_id AS VARCHAR), level, song_id, artist_id, CAST(session_id AS VARCHAR), location, user_agent, CAST(year AS VARCHAR), CAST(month AS VARCHAR))), 1, 4))::INTEGER,
         start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS INTEGER) AS songplay_id, *
FROM m
