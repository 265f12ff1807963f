-- The play time's week, for every play.
SELECT ts, CAST(week(make_timestamp(ts * 1000)) AS INTEGER) AS week FROM listen_events WHERE page = 'NextSong'
