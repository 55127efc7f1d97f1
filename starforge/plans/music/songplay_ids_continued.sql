-- Batch plays numbered after the target's count, by MD5 bucket, then (session, item, ts).
WITH p AS (SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, file_name
           FROM play_log WHERE page = 'NextSong'),
t AS (SELECT count(*) AS n FROM p WHERE file_name < 'log_data/2018/11/2018-11-16')
SELECT CAST(t.n + row_number() OVER (ORDER BY ('0x' || substr(md5(concat_ws(chr(31), CAST(session_id AS VARCHAR), CAST(item_in_session AS VARCHAR), CAST(ts AS VARCHAR))), 1, 4))::INTEGER,
         session_id, item_in_session, ts) AS BIGINT) AS songplay_id,
       session_id, item_in_session, ts
FROM p, t WHERE file_name >= 'log_data/2018/11/2018-11-16'
