-- Posts with more than one stage flag.
SELECT tweet_id, stage_count FROM (
  SELECT tweet_id,
         CAST((coalesce(doggo, 'None') <> 'None')::INTEGER + (coalesce(floofer, 'None') <> 'None')::INTEGER
              + (coalesce(pupper, 'None') <> 'None')::INTEGER + (coalesce(puppo, 'None') <> 'None')::INTEGER
              AS INTEGER) AS stage_count
  FROM post_archive)
WHERE stage_count >= 2
