-- Distinct whole-second times of all events; weekday 'SUN'..'SAT'.
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, upper(strftime(t, '%a')) AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t FROM play_log)
