-- Row counts after loading every delivery date: equal to a load of all files at once.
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
  FROM catalog_checked WHERE reason IS NULL),
log_checked AS (
SELECT file_path, line_no, line, j,
  CASE WHEN line IS NULL OR regexp_matches(line, '^\s*$') THEN 'blank'
       WHEN NOT coalesce(json_valid(line), false) OR json_type(j) <> 'OBJECT' THEN 'not_json'
       WHEN coalesce(json_type(j, '$.artist') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.auth') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.firstName') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.gender') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.lastName') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.level') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.location') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.method') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.page') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.song') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.userAgent') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.userId') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.itemInSession') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
         OR coalesce(json_type(j, '$.sessionId') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
         OR coalesce(json_type(j, '$.status') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
         OR coalesce(json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
         OR coalesce(json_type(j, '$.length') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
         OR coalesce(json_type(j, '$.registration') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false) THEN 'wrong_type' END AS reason
FROM (SELECT *, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM log_json)),
events AS (
  SELECT json_extract_string(j, '$.artist') AS artist,
       json_extract_string(j, '$.auth') AS auth,
       json_extract_string(j, '$.firstName') AS firstName,
       json_extract_string(j, '$.gender') AS gender,
       CAST(json_extract(j, '$.itemInSession') AS BIGINT) AS itemInSession,
       json_extract_string(j, '$.lastName') AS lastName,
       CAST(json_extract(j, '$.length') AS DOUBLE) AS length,
       json_extract_string(j, '$.level') AS level,
       json_extract_string(j, '$.location') AS location,
       json_extract_string(j, '$.method') AS method,
       json_extract_string(j, '$.page') AS page,
       CAST(json_extract(j, '$.registration') AS DOUBLE) AS registration,
       CAST(json_extract(j, '$.sessionId') AS BIGINT) AS sessionId,
       json_extract_string(j, '$.song') AS song,
       CAST(json_extract(j, '$.status') AS BIGINT) AS status,
       CAST(json_extract(j, '$.ts') AS BIGINT) AS ts,
       json_extract_string(j, '$.userAgent') AS userAgent,
       json_extract_string(j, '$.userId') AS userId
  FROM log_checked WHERE reason IS NULL),
plays AS (SELECT * FROM events WHERE page = 'NextSong')
SELECT 'users' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays WHERE userId IS NOT NULL)) AS row_count
UNION ALL SELECT 'time', (SELECT count(*) FROM (SELECT DISTINCT ts FROM plays))
UNION ALL SELECT 'songplays', (SELECT count(*) FROM plays p LEFT JOIN catalog r ON p.song = r.title AND p.artist = r.artist_name AND p.length = r.duration)
