-- The play time's hour, for every play.
SELECT ts, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour FROM listen_events WHERE page = 'NextSong'
