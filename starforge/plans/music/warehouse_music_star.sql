-- Row counts of the warehouse staging and star tables; staged text is cut to 256 UTF-8 bytes.
WITH ev AS (SELECT CASE WHEN artist IS NULL OR strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda i: strlen(left(artist, i)) <= 256))) END AS artist, CASE WHEN auth IS NULL OR strlen(auth) <= 256 THEN auth ELSE left(auth, list_max(list_filter(range(0, length(auth) + 1), lambda i: strlen(left(auth, i)) <= 256))) END AS auth, CASE WHEN firstName IS NULL OR strlen(firstName) <= 256 THEN firstName ELSE left(firstName, list_max(list_filter(range(0, length(firstName) + 1), lambda i: strlen(left(firstName, i)) <= 256))) END AS firstName, CASE WHEN gender IS NULL OR strlen(gender) <= 256 THEN gender ELSE left(gender, list_max(list_filter(range(0, length(gender) + 1), lambda i: strlen(left(gender, i)) <= 256))) END AS gender, CASE WHEN lastName IS NULL OR strlen(lastName) <= 256 THEN lastName ELSE left(lastName, list_max(list_filter(range(0, length(lastName) + 1), lambda i: strlen(left(lastName, i)) <= 256))) END AS lastName, CASE WHEN level IS NULL OR strlen(level) <= 256 THEN level ELSE left(level, list_max(list_filter(range(0, length(level) + 1), lambda i: strlen(left(level, i)) <= 256))) END AS level, CASE WHEN location IS NULL OR strlen(location) <= 256 THEN location ELSE left(location, list_max(list_filter(range(0, length(location) + 1), lambda i: strlen(left(location, i)) <= 256))) END AS location, CASE WHEN method IS NULL OR strlen(method) <= 256 THEN method ELSE left(method, list_max(list_filter(range(0, length(method) + 1), lambda i: strlen(left(method, i)) <= 256))) END AS method, CASE WHEN page IS NULL OR strlen(page) <= 256 THEN page ELSE left(page, list_max(list_filter(range(0, length(page) + 1), lambda i: strlen(left(page, i)) <= 256))) END AS page, CASE WHEN song IS NULL OR strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda i: strlen(left(song, i)) <= 256))) END AS song, CASE WHEN userAgent IS NULL OR strlen(userAgent) <= 256 THEN userAgent ELSE left(userAgent, list_max(list_filter(range(0, length(userAgent) + 1), lambda i: strlen(left(userAgent, i)) <= 256))) END AS userAgent, itemInSession, sessionId, ts, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id FROM play_log),
so AS (SELECT CASE WHEN artist_id IS NULL OR strlen(artist_id) <= 256 THEN artist_id ELSE left(artist_id, list_max(list_filter(range(0, length(artist_id) + 1), lambda i: strlen(left(artist_id, i)) <= 256))) END AS artist_id, CASE WHEN artist_location IS NULL OR strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda i: strlen(left(artist_location, i)) <= 256))) END AS artist_location, CASE WHEN artist_name IS NULL OR strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda i: strlen(left(artist_name, i)) <= 256))) END AS artist_name, CASE WHEN song_id IS NULL OR strlen(song_id) <= 256 THEN song_id ELSE left(song_id, list_max(list_filter(range(0, length(song_id) + 1), lambda i: strlen(left(song_id, i)) <= 256))) END AS song_id, CASE WHEN title IS NULL OR strlen(title) <= 256 THEN title ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda i: strlen(left(title, i)) <= 256))) END AS title, artist_latitude, artist_longitude, duration, CAST(year AS INTEGER) AS year FROM song_catalog),
top AS (SELECT artist_id, max(song_id) AS song_id FROM so GROUP BY artist_id),
latest AS (SELECT user_id, max(ts) AS ts FROM ev WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT 'staging_events' AS "table", count(*) AS row_count FROM ev
UNION ALL
SELECT 'staging_songs', count(*) FROM so
UNION ALL
SELECT 'songs', count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM so)
UNION ALL
SELECT 'artists', count(*) FROM (
  SELECT DISTINCT so.artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM so JOIN top ON so.artist_id = top.artist_id AND so.song_id = top.song_id)
UNION ALL
SELECT 'users', count(*) FROM (
  SELECT DISTINCT ev.user_id, firstName, lastName, gender, level
  FROM ev JOIN latest ON ev.user_id = latest.user_id AND ev.ts = latest.ts WHERE ev.page = 'NextSong')
UNION ALL
SELECT 'time', count(*) FROM (SELECT DISTINCT ts // 1000 FROM ev)
UNION ALL
SELECT 'songplays', count(*) FROM (
  SELECT DISTINCT ev.ts // 1000, ev.user_id, ev.level, so.song_id, so.artist_id, ev.sessionId, ev.location, ev.userAgent
  FROM ev JOIN so ON ev.song = so.title AND ev.artist = so.artist_name WHERE ev.page = 'NextSong')
