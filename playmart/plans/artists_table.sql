-- Artists table: every catalog record with an artist id.
SELECT artist_id, artist_latitude, artist_longitude, artist_location, artist_name, year, num_songs
FROM song_records WHERE artist_id IS NOT NULL
