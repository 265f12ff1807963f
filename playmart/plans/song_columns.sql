-- The songs columns of every catalog record.
SELECT song_id, duration, artist_id, year, title FROM song_records
