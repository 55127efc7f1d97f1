-- Songs ranked by plays within each week, with their rank in the week before.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong'),
s AS (
  SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, song AS song_title, artist AS artist_name, count(*) AS plays,
         count(DISTINCT NULLIF(userId, '')) AS listeners
  FROM p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS rank FROM s)
SELECT r.week_start, r.rank, r.song_title, r.artist_name, r.plays, r.listeners, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.week_start = r.week_start - 7 AND b.song_title = r.song_title AND b.artist_name = r.artist_name
WHERE r.rank <= 10
