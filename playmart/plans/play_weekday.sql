-- The play time's weekday, for every play.
SELECT ts, CAST(dayofweek(make_timestamp(ts * 1000)) + 1 AS INTEGER) AS weekday FROM listen_events WHERE page = 'NextSong'
