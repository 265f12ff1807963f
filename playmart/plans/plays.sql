-- Song-play events: page exactly 'NextSong', all columns, repeats kept.
SELECT * FROM listen_events WHERE page = 'NextSong'
