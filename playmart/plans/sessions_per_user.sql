-- Sessions, plays and active days per listener over distinct event content.
WITH e AS (SELECT DISTINCT ts, userId, sessionId, itemInSession, page, auth, method, status, level, firstName, lastName, gender, location, userAgent, registration, song, artist, length FROM listen_events)
SELECT userId AS user_id, count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong') / count(DISTINCT sessionId) AS plays_per_session,
       count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS active_days
FROM e WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL GROUP BY 1
