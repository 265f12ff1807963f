-- Catalog records breaking each data-quality rule.
WITH k AS (
  SELECT count(song_id) AS with_id, count(*) FILTER (WHERE song_id IS NULL) AS null_id,
         count(DISTINCT song_id) AS ids
  FROM song_records WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration)
SELECT 'null_song_id' AS rule, count(*) FILTER (WHERE song_id IS NULL) AS rows FROM song_records
UNION ALL SELECT 'null_artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM song_records
UNION ALL SELECT 'year_zero', count(*) FILTER (WHERE year = 0) FROM song_records
UNION ALL SELECT 'partial_coordinates', count(*) FILTER (WHERE (artist_latitude IS NULL) <> (artist_longitude IS NULL)) FROM song_records
UNION ALL SELECT 'empty_location', count(*) FILTER (WHERE artist_location = '') FROM song_records
UNION ALL SELECT 'untrimmed_text', count(*) FILTER (WHERE regexp_matches(title, '^\s|\s$') OR regexp_matches(artist_name, '^\s|\s$')) FROM song_records
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM song_records
  GROUP BY song_id, title, duration, year, artist_id, artist_name, artist_location, artist_latitude, artist_longitude, num_songs)
UNION ALL SELECT 'shared_song_id', CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id)
UNION ALL SELECT 'ambiguous_match_key', CAST(coalesce(sum(
  CASE WHEN null_id >= 1 OR ids >= 2 THEN with_id ELSE 0 END
  + CASE WHEN null_id >= 2 OR ids >= 1 THEN null_id ELSE 0 END), 0) AS BIGINT) FROM k
