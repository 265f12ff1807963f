-- One row per listener from its latest event.
WITH e AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
r AS (SELECT *, min(ts) OVER (PARTITION BY userId) AS first_ts,
             row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level DESC, sessionId DESC, itemInSession DESC,
               page ASC NULLS LAST, auth ASC NULLS LAST, method ASC NULLS LAST, status ASC NULLS LAST,
               firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST, location ASC NULLS LAST,
               userAgent ASC NULLS LAST, registration ASC NULLS LAST, song ASC NULLS LAST, artist ASC NULLS LAST,
               length ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
      FROM e)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, location,
       make_timestamp(first_ts * 1000) AS first_seen, make_timestamp(ts * 1000) AS last_seen
FROM r WHERE rn = 1
