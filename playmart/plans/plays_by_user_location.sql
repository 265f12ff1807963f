-- Plays, listeners and seconds per user location.
SELECT location, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners, sum(length) AS seconds
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
