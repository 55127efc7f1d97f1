-- Distinct play instants with UTC calendar parts; weekday 1..7 from Sunday.
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM play_log WHERE page = 'NextSong')
