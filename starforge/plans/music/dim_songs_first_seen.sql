-- First catalog row per song id in file_path order.
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DECIMAL(20,10)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog)
WHERE rn = 1
