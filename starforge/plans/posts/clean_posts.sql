-- Original posts with names, time, source and stage fixed.
SELECT tweet_id,
       strptime(timestamp, '%Y-%m-%d %H:%M:%S +0000') AS timestamp,
       CASE WHEN regexp_matches(source, '<a\b[^>]*>(.*?)</a>')
            THEN regexp_extract(source, '<a\b[^>]*>(.*?)</a>', 1) END AS source,
       text, rating_numerator, rating_denominator,
       CASE WHEN regexp_full_match(name, '[a-z]+') THEN 'None' ELSE name END AS name,
       greatest(doggo, floofer, pupper, puppo) AS stage
FROM post_archive
WHERE retweeted_status_id IS NULL AND in_reply_to_status_id IS NULL AND expanded_urls IS NOT NULL
