-- Pearson correlation of reposts and likes over complete pairs.
WITH clean AS (
  SELECT tweet_id,
         strptime(timestamp, '%Y-%m-%d %H:%M:%S +0000') AS timestamp,
         CASE WHEN regexp_matches(source, '<a\b[^>]*>(.*?)</a>')
              THEN regexp_extract(source, '<a\b[^>]*>(.*?)</a>', 1) END AS source,
         text, rating_numerator, rating_denominator,
         CASE WHEN regexp_full_match(name, '[a-z]+') THEN 'None' ELSE name END AS name,
         greatest(doggo, floofer, pupper, puppo) AS stage
  FROM post_archive
  WHERE retweeted_status_id IS NULL AND in_reply_to_status_id IS NULL AND expanded_urls IS NOT NULL),
counts AS (
  SELECT id, max(retweet_count) AS retweets, max(favorite_count) AS likes FROM post_counters GROUP BY id),
pred AS (
  SELECT tweet_id, jpg_url, img_num,
         CASE WHEN p1_dog THEN p1 WHEN p2_dog THEN p2 WHEN p3_dog THEN p3 ELSE 'Unknown' END AS breed,
         CASE WHEN p1_dog THEN p1_conf WHEN p2_dog THEN p2_conf WHEN p3_dog THEN p3_conf ELSE 0.0 END AS conf
  FROM image_predictions),
master AS (
  SELECT c.tweet_id AS Tweet_Id, c.timestamp AS Timestamp, c.source AS Source, c.text AS Text,
         c.rating_numerator AS Rating_Numerator, c.rating_denominator AS Rating_Denominator,
         c.name AS Dog_Name, c.stage AS Dog_Stage, k.retweets AS Retweets, k.likes AS Likes,
         p.jpg_url AS Image_URL, p.img_num AS Image_Number,
         upper(left(p.breed, 1)) || lower(substr(p.breed, 2)) AS Dog_Breed, p.conf AS Breed_Prediction_Confidence
  FROM clean c LEFT JOIN counts k ON k.id = c.tweet_id LEFT JOIN pred p ON p.tweet_id = c.tweet_id)
SELECT count(*) AS pairs,
       CASE WHEN count(*) < 2 OR stddev_samp(Retweets) = 0 OR stddev_samp(Likes) = 0 THEN NULL
            ELSE covar_samp(Retweets, Likes) / (stddev_samp(Retweets) * stddev_samp(Likes)) END AS correlation
FROM master WHERE Retweets IS NOT NULL AND Likes IS NOT NULL
