-- Songs dimension: every catalog record with a song id.
SELECT song_id, duration, artist_id, year, title FROM song_records WHERE song_id IS NOT NULL
