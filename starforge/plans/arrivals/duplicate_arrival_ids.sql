-- Arrival ids occurring more than once.
SELECT cicid, count(*) AS row_count FROM arrivals WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(*) > 1
