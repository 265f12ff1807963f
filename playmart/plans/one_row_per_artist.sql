-- One representative catalog row per artist id.
WITH artist_one AS (
  SELECT artist_id, artist_latitude, artist_longitude, artist_location, artist_name, year, num_songs
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY artist_id
      ORDER BY year DESC NULLS LAST, artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
               artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST, num_songs ASC NULLS LAST) AS rn
    FROM song_records WHERE artist_id IS NOT NULL)
  WHERE rn = 1
)
SELECT * FROM artist_one
