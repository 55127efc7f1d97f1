-- Every play left-joined on title, artist and whole-second duration, keyed by MD5.
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S'))
           AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p
LEFT JOIN song_catalog s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
WHERE p.page = 'NextSong'
