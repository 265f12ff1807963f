-- Plays and listeners per UTC hour of day.
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
