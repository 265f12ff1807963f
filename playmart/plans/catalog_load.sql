-- Row counts the catalog load writes: songs, artists and rejected lines.
WITH catalog_checked AS (
SELECT file_path, line, j,
  CASE WHEN line IS NULL OR regexp_matches(line, '^\s*$') THEN 'blank'
       WHEN NOT coalesce(json_valid(line), false) OR json_type(j) <> 'OBJECT' THEN 'not_json'
       WHEN coalesce(json_type(j, '$.song_id') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.title') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.artist_id') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.artist_name') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.artist_location') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.duration') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
         OR coalesce(json_type(j, '$.artist_latitude') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
         OR coalesce(json_type(j, '$.artist_longitude') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
         OR coalesce(json_type(j, '$.year') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
         OR coalesce(json_type(j, '$.num_songs') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false) THEN 'wrong_type' END AS reason
FROM (SELECT *, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM song_json)),
catalog AS (
  SELECT json_extract_string(j, '$.song_id') AS song_id,
       json_extract_string(j, '$.title') AS title,
       CAST(json_extract(j, '$.duration') AS DOUBLE) AS duration,
       CAST(json_extract(j, '$.year') AS BIGINT) AS year,
       json_extract_string(j, '$.artist_id') AS artist_id,
       json_extract_string(j, '$.artist_name') AS artist_name,
       json_extract_string(j, '$.artist_location') AS artist_location,
       CAST(json_extract(j, '$.artist_latitude') AS DOUBLE) AS artist_latitude,
       CAST(json_extract(j, '$.artist_longitude') AS DOUBLE) AS artist_longitude,
       CAST(json_extract(j, '$.num_songs') AS BIGINT) AS num_songs
  FROM catalog_checked WHERE reason IS NULL)
SELECT 'songs' AS table_name, (SELECT count(*) FROM catalog WHERE song_id IS NOT NULL) AS row_count
UNION ALL SELECT 'artists', (SELECT count(*) FROM catalog WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'rejected', (SELECT count(*) FROM catalog_checked WHERE reason IS NOT NULL)
