-- Every line with an artist, eleven columns.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM play_log WHERE artist IS NOT NULL AND artist <> ''
