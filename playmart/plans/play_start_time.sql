-- The play time's start_time, for every play.
SELECT ts, make_timestamp(ts * 1000) AS start_time FROM listen_events WHERE page = 'NextSong'
