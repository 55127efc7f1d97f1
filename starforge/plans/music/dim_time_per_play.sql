-- One time row per row of the hashed fact; weekday '0'..'6' from Sunday.
WITH f AS (
  SELECT make_timestamp((p.ts // 1000) * 1000000) AS t
  FROM play_log p
  LEFT JOIN song_catalog s
    ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
  WHERE p.page = 'NextSong')
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS VARCHAR) AS weekday
FROM f
