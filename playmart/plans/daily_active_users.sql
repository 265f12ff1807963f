-- Per UTC date: distinct listeners on any page, plays and events.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS date, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) AS events
FROM listen_events GROUP BY 1
