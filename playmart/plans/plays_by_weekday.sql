-- Plays and listeners per weekday, Sunday=1.
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) + 1 AS INTEGER) AS weekday, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
