-- Distinct song tuples of the catalog.
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_catalog
