-- The play time's month, for every play.
SELECT ts, CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month FROM listen_events WHERE page = 'NextSong'
