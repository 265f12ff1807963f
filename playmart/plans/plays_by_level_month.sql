-- Plays and listeners per month and level.
SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, level,
       count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2, 3
