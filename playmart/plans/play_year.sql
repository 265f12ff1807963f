-- The play time's year, for every play.
SELECT ts, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year FROM listen_events WHERE page = 'NextSong'
