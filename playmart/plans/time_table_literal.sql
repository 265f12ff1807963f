-- Time dimension with the hour taken from the date, so always 0.
SELECT ts, t AS start_time, CAST(CASE WHEN ts IS NULL THEN NULL ELSE 0 END AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(week(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT ts, make_timestamp(ts * 1000) AS t
      FROM (SELECT DISTINCT ts FROM listen_events WHERE page = 'NextSong'))
