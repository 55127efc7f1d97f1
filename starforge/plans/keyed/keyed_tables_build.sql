-- Distinct keys of each keyed table.
SELECT 'artist_library' AS "table", count(*) AS row_count
FROM (SELECT DISTINCT sessionId, itemInSession FROM play_log WHERE artist IS NOT NULL AND artist <> '')
UNION ALL
SELECT 'user_library', count(*)
FROM (SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER), sessionId, itemInSession FROM play_log WHERE artist IS NOT NULL AND artist <> '')
UNION ALL
SELECT 'music_history', count(*)
FROM (SELECT DISTINCT song, TRY_CAST(NULLIF(userId, '') AS INTEGER) FROM play_log WHERE artist IS NOT NULL AND artist <> '')
