-- Per UTC month: active listeners, paying listeners and plays.
SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN CASE WHEN userId <> '' THEN userId END END) AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events GROUP BY 1, 2
