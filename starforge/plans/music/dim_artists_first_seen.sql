-- First catalog row per artist id in file_path order.
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS FLOAT) AS latitude, CAST(artist_longitude AS FLOAT) AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_catalog)
WHERE rn = 1
