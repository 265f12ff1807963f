-- First 3 songs rows ordered by every column, nulls last.
SELECT song_id, duration, artist_id, year, title FROM song_records WHERE song_id IS NOT NULL
ORDER BY song_id ASC NULLS LAST, duration ASC NULLS LAST, artist_id ASC NULLS LAST,
         year ASC NULLS LAST, title ASC NULLS LAST
LIMIT 3
