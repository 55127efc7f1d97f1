-- Every distinct user tuple seen on plays.
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong'
