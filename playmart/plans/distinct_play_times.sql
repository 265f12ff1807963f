-- Distinct play timestamps with their start time.
SELECT DISTINCT ts, make_timestamp(ts * 1000) AS start_time FROM listen_events WHERE page = 'NextSong'
