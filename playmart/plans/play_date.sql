-- The play time's date, for every play.
SELECT ts, CAST(make_timestamp(ts * 1000) AS DATE) AS date FROM listen_events WHERE page = 'NextSong'
