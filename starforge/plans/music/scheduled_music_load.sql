-- Row counts after one scheduled run for a November 2018 run time.
WITH staged AS (SELECT * FROM play_log WHERE starts_with(file_name, 'log_data/2018/11/')),
fact AS (
  SELECT p.ts FROM staged p
  LEFT JOIN song_catalog s
    ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
  WHERE p.page = 'NextSong')
SELECT 'songplays' AS "table", count(*) AS row_count FROM fact
UNION ALL
SELECT 'songs', count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL
SELECT 'artists', count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                                                   artist_longitude FROM song_catalog)
UNION ALL
SELECT 'users', count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM staged
                               WHERE page = 'NextSong')
UNION ALL
SELECT 'time', count(*) FROM fact
