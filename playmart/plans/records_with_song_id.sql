-- Catalog records with a song id.
SELECT * FROM song_records WHERE song_id IS NOT NULL
