-- Null keys, repeated keys and over-long text of the five lake tables.
SELECT *, null_keys = 0 AND duplicate_keys = 0 AND over_width = 0 AS passed FROM (
SELECT 'songs' AS "table", count(*) FILTER (WHERE song_id IS NULL) AS null_keys,
       count(song_id) - count(DISTINCT song_id) AS duplicate_keys,
       count(*) FILTER (WHERE coalesce(strlen(song_id) > 256 OR strlen(title) > 256 OR strlen(artist_id) > 256, FALSE)) AS over_width
FROM (
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_catalog
)
UNION ALL
SELECT 'artists' AS "table", count(*) FILTER (WHERE artist_id IS NULL) AS null_keys,
       count(artist_id) - count(DISTINCT artist_id) AS duplicate_keys,
       count(*) FILTER (WHERE coalesce(strlen(artist_id) > 256 OR strlen(name) > 256 OR strlen(location) > 256, FALSE)) AS over_width
FROM (
WITH top AS (SELECT artist_id, max(song_id) AS song_id FROM song_catalog GROUP BY artist_id)
SELECT DISTINCT c.artist_id, c.artist_name AS name, c.artist_location AS location,
       c.artist_latitude AS latitude, c.artist_longitude AS longitude
FROM song_catalog c JOIN top ON c.artist_id = top.artist_id AND c.song_id = top.song_id
)
UNION ALL
SELECT 'users' AS "table", count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
       count(user_id) - count(DISTINCT user_id) AS duplicate_keys,
       count(*) FILTER (WHERE coalesce(strlen(first_name) > 256 OR strlen(last_name) > 256 OR strlen(gender) > 256 OR strlen(level) > 256, FALSE)) AS over_width
FROM (
WITH p AS (SELECT *, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id FROM play_log WHERE page = 'NextSong'),
m AS (SELECT user_id, max(ts) AS ts FROM p WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT DISTINCT p.user_id, p.firstName AS first_name, p.lastName AS last_name, p.gender, p.level
FROM p JOIN m ON p.user_id = m.user_id AND p.ts = m.ts
)
UNION ALL
SELECT 'time' AS "table", count(*) FILTER (WHERE start_time IS NULL) AS null_keys,
       count(start_time) - count(DISTINCT start_time) AS duplicate_keys,
       count(*) FILTER (WHERE coalesce(FALSE, FALSE)) AS over_width
FROM (
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM play_log WHERE page = 'NextSong')
)
UNION ALL
SELECT 'songplays' AS "table", count(*) FILTER (WHERE songplay_id IS NULL) AS null_keys,
       count(songplay_id) - count(DISTINCT songplay_id) AS duplicate_keys,
       count(*) FILTER (WHERE coalesce(strlen(level) > 256 OR strlen(song_id) > 256 OR strlen(artist_id) > 256 OR strlen(location) > 256 OR strlen(user_agent) > 256, FALSE)) AS over_width
FROM (
WITH m AS (
  SELECT DISTINCT epoch_ms(p.ts) AS start_time, TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level,
         s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
         CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
  FROM play_log p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
  WHERE p.page = 'NextSong')
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS INTEGER) AS songplay_id, *
FROM m
)
)
