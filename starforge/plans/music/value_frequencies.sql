-- Frequency of each non-null page.
SELECT page, count(*) AS event_count FROM play_log WHERE page IS NOT NULL GROUP BY page
