-- Consecutive page pairs within sessions.
WITH e AS (SELECT DISTINCT ts, userId, sessionId, itemInSession, page, auth, method, status, level, firstName, lastName, gender, location, userAgent, registration, song, artist, length FROM listen_events),
s AS (SELECT page, lead(page) OVER w AS to_page, lead(1) OVER w AS has_next
      FROM e WHERE sessionId IS NOT NULL
      WINDOW w AS (PARTITION BY sessionId ORDER BY ts NULLS LAST, itemInSession NULLS LAST, page NULLS LAST, userId NULLS LAST, auth NULLS LAST,
                                 method NULLS LAST, status NULLS LAST, level NULLS LAST, firstName NULLS LAST, lastName NULLS LAST,
                                 gender NULLS LAST, location NULLS LAST, userAgent NULLS LAST, registration NULLS LAST,
                                 song NULLS LAST, artist NULLS LAST, length NULLS LAST))
SELECT page AS from_page, to_page, count(*) AS count FROM s WHERE has_next IS NOT NULL GROUP BY 1, 2
