-- Each archive column's type and number of non-null values.
SELECT 1 AS position, 'tweet_id' AS "column", 'bigint' AS data_type, count("tweet_id") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 2 AS position, 'in_reply_to_status_id' AS "column", 'string' AS data_type, count("in_reply_to_status_id") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 3 AS position, 'in_reply_to_user_id' AS "column", 'string' AS data_type, count("in_reply_to_user_id") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 4 AS position, 'timestamp' AS "column", 'string' AS data_type, count("timestamp") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 5 AS position, 'source' AS "column", 'string' AS data_type, count("source") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 6 AS position, 'text' AS "column", 'string' AS data_type, count("text") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 7 AS position, 'retweeted_status_id' AS "column", 'string' AS data_type, count("retweeted_status_id") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 8 AS position, 'retweeted_status_user_id' AS "column", 'string' AS data_type, count("retweeted_status_user_id") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 9 AS position, 'retweeted_status_timestamp' AS "column", 'string' AS data_type, count("retweeted_status_timestamp") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 10 AS position, 'expanded_urls' AS "column", 'string' AS data_type, count("expanded_urls") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 11 AS position, 'rating_numerator' AS "column", 'int' AS data_type, count("rating_numerator") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 12 AS position, 'rating_denominator' AS "column", 'int' AS data_type, count("rating_denominator") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 13 AS position, 'name' AS "column", 'string' AS data_type, count("name") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 14 AS position, 'doggo' AS "column", 'string' AS data_type, count("doggo") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 15 AS position, 'floofer' AS "column", 'string' AS data_type, count("floofer") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 16 AS position, 'pupper' AS "column", 'string' AS data_type, count("pupper") AS non_null, count(*) AS rows FROM post_archive
UNION ALL
SELECT 17 AS position, 'puppo' AS "column", 'string' AS data_type, count("puppo") AS non_null, count(*) AS rows FROM post_archive
