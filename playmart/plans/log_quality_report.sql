-- Log events breaking each data-quality rule.
WITH f AS (SELECT *, try_cast(nullif(regexp_extract(string_split(source_file, '/')[-1], '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS fd, CAST(make_timestamp(ts * 1000) AS DATE) AS ed FROM listen_events)
SELECT 'null_user_id' AS rule, count(*) FILTER (WHERE userId IS NULL) AS rows FROM f
UNION ALL SELECT 'empty_user_id', count(*) FILTER (WHERE userId = '') FROM f
UNION ALL SELECT 'play_missing_song', count(*) FILTER (WHERE page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL)) FROM f
UNION ALL SELECT 'song_outside_play', count(*) FILTER (WHERE page IS DISTINCT FROM 'NextSong' AND song IS NOT NULL) FROM f
UNION ALL SELECT 'late', count(*) FILTER (WHERE fd > ed) FROM f
UNION ALL SELECT 'null_level', count(*) FILTER (WHERE level IS NULL) FROM f
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM listen_events
  GROUP BY ts, userId, sessionId, itemInSession, page, auth, method, status, level, firstName, lastName,
           gender, location, userAgent, registration, song, artist, length, source_file)
UNION ALL SELECT 'redelivered', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM listen_events
  GROUP BY ts, userId, sessionId, itemInSession, page, auth, method, status, level, firstName, lastName,
           gender, location, userAgent, registration, song, artist, length)
