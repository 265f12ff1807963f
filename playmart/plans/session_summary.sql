-- One row per session over distinct event content.
WITH e AS (SELECT DISTINCT ts, userId, sessionId, itemInSession, page, auth, method, status, level, firstName, lastName, gender, location, userAgent, registration, song, artist, length FROM listen_events)
SELECT sessionId AS session_id, min(userId) AS user_id, count(DISTINCT userId) AS users,
       make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       sum(length) FILTER (WHERE page = 'NextSong') AS seconds,
       (max(ts) - min(ts)) / 60000.0 AS minutes
FROM e WHERE sessionId IS NOT NULL GROUP BY 1
