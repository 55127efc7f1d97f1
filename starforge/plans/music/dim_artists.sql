-- Artist fields of the rows holding each artist's greatest song id; ties survive.
WITH top AS (SELECT artist_id, max(song_id) AS song_id FROM song_catalog GROUP BY artist_id)
SELECT DISTINCT c.artist_id, c.artist_name AS name, c.artist_location AS location,
       c.artist_latitude AS latitude, c.artist_longitude AS longitude
FROM song_catalog c JOIN top ON c.artist_id = top.artist_id AND c.song_id = top.song_id
