-- Each play line's time and its display text.
SELECT sessionId AS session_id, itemInSession AS item_in_session, epoch_ms(ts) AS start_time,
       strftime(epoch_ms(ts), '%b %d %Y %H:%M:%S') AS datetime
FROM play_log WHERE page = 'NextSong'
