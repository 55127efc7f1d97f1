-- One row per logged event.
SELECT DISTINCT * FROM play_log
