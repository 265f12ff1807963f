-- Plays per user id.
SELECT userId AS user_id, count(*) AS count FROM listen_events WHERE page = 'NextSong' GROUP BY 1
