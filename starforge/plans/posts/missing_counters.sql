-- Posts with no counter row.
SELECT a.tweet_id FROM post_archive a
WHERE NOT EXISTS (SELECT 1 FROM post_counters c WHERE c.id = a.tweet_id)
