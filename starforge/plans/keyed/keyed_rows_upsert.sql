-- The session table after all files, last write per key winning.
WITH rows AS (
  SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, sessionId AS session_id,
         CAST(itemInSession AS INTEGER) AS item_in_session, artist AS artist_name, song AS song_title,
         coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS "user", file_name, ts
  FROM play_log WHERE artist <> '')
SELECT user_id, session_id, item_in_session, artist_name, song_title, "user"
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
                                   ORDER BY file_name DESC, ts DESC) AS rn FROM rows)
WHERE rn = 1
