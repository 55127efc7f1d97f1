-- Row counts of the row-store star after loading every file.
SELECT 'songplays' AS "table", count(*) AS row_count FROM play_log WHERE page = 'NextSong'
UNION ALL
SELECT 'users', count(DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER)) FROM play_log WHERE page = 'NextSong'
UNION ALL
SELECT 'time', count(DISTINCT ts // 1000) FROM play_log WHERE page = 'NextSong'
UNION ALL
SELECT 'songs', count(DISTINCT song_id) FROM song_catalog
UNION ALL
SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog
