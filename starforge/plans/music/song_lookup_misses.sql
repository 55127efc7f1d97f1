-- Plays whose exact title, first-seen artist name and duration lookup fails, by first failing part.
WITH artists AS (
  SELECT artist_id, artist_name AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path) AS rn FROM song_catalog)
  WHERE rn = 1),
songs AS (
  SELECT c.title, a.name, CAST(c.duration AS DECIMAL(20,10)) AS duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog) c
  JOIN artists a USING (artist_id) WHERE c.rn = 1),
p AS (SELECT song, artist, CAST(length AS DECIMAL(20,10)) AS length FROM play_log WHERE page = 'NextSong'),
r AS (
  SELECT CASE
           WHEN NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = p.song) THEN 'title'
           WHEN NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = p.song AND s.name = p.artist) THEN 'artist'
           WHEN NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = p.song AND s.name = p.artist
                                                    AND s.duration = p.length) THEN 'duration'
         END AS reason
  FROM p)
SELECT reason, count(*) AS play_count FROM r WHERE reason IS NOT NULL GROUP BY reason
