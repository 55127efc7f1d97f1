-- Hash keys of the scheduled fact that occur more than once.
WITH f AS (
  SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S'))
           AS songplay_id
  FROM play_log p
  LEFT JOIN song_catalog s
    ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
  WHERE p.page = 'NextSong')
SELECT songplay_id, count(*) AS row_count FROM f GROUP BY songplay_id HAVING count(*) > 1
