-- The play time's day, for every play.
SELECT ts, CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day FROM listen_events WHERE page = 'NextSong'
