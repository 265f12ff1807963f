-- Songs rows selected by SQL.
SELECT song_id, duration, artist_id, year, title FROM song_records WHERE song_id IS NOT NULL
