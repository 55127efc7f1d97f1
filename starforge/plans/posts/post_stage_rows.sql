-- One row per original post and stage; 'None' for posts without a stage.
WITH k AS (
  SELECT tweet_id, list_filter([doggo, floofer, pupper, puppo], lambda s: s <> 'None') AS stages FROM post_archive
  WHERE retweeted_status_id IS NULL AND in_reply_to_status_id IS NULL AND expanded_urls IS NOT NULL)
SELECT tweet_id, unnest(CASE WHEN len(stages) = 0 THEN ['None'] ELSE stages END) AS stage FROM k
