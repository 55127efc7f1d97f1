-- Log records in the typed staging layout; text cut to the longest whole-character prefix within 256 UTF-8 bytes.
SELECT
  CASE WHEN artist IS NULL OR strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda i: strlen(left(artist, i)) <= 256))) END AS artist,
  CASE WHEN auth IS NULL OR strlen(auth) <= 256 THEN auth ELSE left(auth, list_max(list_filter(range(0, length(auth) + 1), lambda i: strlen(left(auth, i)) <= 256))) END AS auth,
  CASE WHEN firstName IS NULL OR strlen(firstName) <= 256 THEN firstName ELSE left(firstName, list_max(list_filter(range(0, length(firstName) + 1), lambda i: strlen(left(firstName, i)) <= 256))) END AS first_name,
  CASE WHEN gender IS NULL OR strlen(gender) <= 256 THEN gender ELSE left(gender, list_max(list_filter(range(0, length(gender) + 1), lambda i: strlen(left(gender, i)) <= 256))) END AS gender,
  CAST(itemInSession AS INTEGER) AS item_in_session,
  CASE WHEN lastName IS NULL OR strlen(lastName) <= 256 THEN lastName ELSE left(lastName, list_max(list_filter(range(0, length(lastName) + 1), lambda i: strlen(left(lastName, i)) <= 256))) END AS last_name,
  length AS length,
  CASE WHEN level IS NULL OR strlen(level) <= 256 THEN level ELSE left(level, list_max(list_filter(range(0, length(level) + 1), lambda i: strlen(left(level, i)) <= 256))) END AS level,
  CASE WHEN location IS NULL OR strlen(location) <= 256 THEN location ELSE left(location, list_max(list_filter(range(0, length(location) + 1), lambda i: strlen(left(location, i)) <= 256))) END AS location,
  CASE WHEN method IS NULL OR strlen(method) <= 256 THEN method ELSE left(method, list_max(list_filter(range(0, length(method) + 1), lambda i: strlen(left(method, i)) <= 256))) END AS method,
  CASE WHEN page IS NULL OR strlen(page) <= 256 THEN page ELSE left(page, list_max(list_filter(range(0, length(page) + 1), lambda i: strlen(left(page, i)) <= 256))) END AS page,
  registration AS registration,
  sessionId AS session_id,
  CASE WHEN song IS NULL OR strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda i: strlen(left(song, i)) <= 256))) END AS song,
  CAST(status AS INTEGER) AS status,
  ts AS start_time,
  CASE WHEN userAgent IS NULL OR strlen(userAgent) <= 256 THEN userAgent ELSE left(userAgent, list_max(list_filter(range(0, length(userAgent) + 1), lambda i: strlen(left(userAgent, i)) <= 256))) END AS user_agent,
  TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id
FROM play_log
