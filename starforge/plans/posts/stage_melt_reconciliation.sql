-- Stage counts before and after collapsing the four stage columns.
WITH kept AS (SELECT * FROM post_archive WHERE retweeted_status_id IS NULL AND in_reply_to_status_id IS NULL AND expanded_urls IS NOT NULL),
counts AS (
SELECT 'doggo' AS stage, count(*) FILTER (WHERE doggo = 'doggo') AS before_count,
       count(*) FILTER (WHERE greatest(doggo, floofer, pupper, puppo) = 'doggo') AS after_count FROM kept
UNION ALL
SELECT 'floofer' AS stage, count(*) FILTER (WHERE floofer = 'floofer') AS before_count,
       count(*) FILTER (WHERE greatest(doggo, floofer, pupper, puppo) = 'floofer') AS after_count FROM kept
UNION ALL
SELECT 'pupper' AS stage, count(*) FILTER (WHERE pupper = 'pupper') AS before_count,
       count(*) FILTER (WHERE greatest(doggo, floofer, pupper, puppo) = 'pupper') AS after_count FROM kept
UNION ALL
SELECT 'puppo' AS stage, count(*) FILTER (WHERE puppo = 'puppo') AS before_count,
       count(*) FILTER (WHERE greatest(doggo, floofer, pupper, puppo) = 'puppo') AS after_count FROM kept
UNION ALL
SELECT 'None' AS stage,
       count(*) FILTER (WHERE doggo = 'None' AND floofer = 'None' AND pupper = 'None' AND puppo = 'None') AS before_count,
       count(*) FILTER (WHERE greatest(doggo, floofer, pupper, puppo) = 'None') AS after_count FROM kept)
SELECT stage, before_count, after_count, before_count - after_count AS difference FROM counts
