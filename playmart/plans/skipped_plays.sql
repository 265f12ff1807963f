-- Plays whose session's next event came before the song could end, per listener.
WITH e AS (SELECT DISTINCT ts, userId, sessionId, itemInSession, page, auth, method, status, level, firstName, lastName, gender, location, userAgent, registration, song, artist, length FROM listen_events),
s AS (SELECT *, lead(ts) OVER w AS next_ts, lead(1) OVER w AS has_next
      FROM e WHERE sessionId IS NOT NULL
      WINDOW w AS (PARTITION BY sessionId ORDER BY ts NULLS LAST, itemInSession NULLS LAST, page NULLS LAST, userId NULLS LAST, auth NULLS LAST,
                                 method NULLS LAST, status NULLS LAST, level NULLS LAST, firstName NULLS LAST, lastName NULLS LAST,
                                 gender NULLS LAST, location NULLS LAST, userAgent NULLS LAST, registration NULLS LAST,
                                 song NULLS LAST, artist NULLS LAST, length NULLS LAST))
SELECT userId AS user_id, count(*) AS plays,
       count(*) FILTER (WHERE length IS NOT NULL AND has_next IS NOT NULL AND next_ts < ts + length * 1000) AS skipped,
       count(*) FILTER (WHERE length IS NOT NULL AND has_next IS NOT NULL AND next_ts < ts + length * 1000) / count(*) AS skip_rate
FROM s WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' GROUP BY 1
