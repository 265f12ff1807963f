-- The play time's seconds, for every play.
SELECT ts, ts / 1000.0 AS seconds FROM listen_events WHERE page = 'NextSong'
