-- Plays per user id, most first.
SELECT userId AS user_id, count(*) AS count FROM listen_events WHERE page = 'NextSong' GROUP BY 1
ORDER BY count DESC, user_id ASC NULLS LAST
