-- Catalog match keys held by several records, with the plays they multiply.
WITH k AS (
  SELECT title, artist_name, duration, count(*) AS records,
         coalesce(list_sort(list(DISTINCT song_id) FILTER (WHERE song_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS song_ids
  FROM song_records WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) >= 2),
p AS (SELECT song, artist, length, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2, 3)
SELECT k.title, k.artist_name, k.duration, k.records, k.song_ids, coalesce(p.plays, 0) AS plays,
       coalesce(p.plays, 0) * (k.records - 1) AS extra_rows
FROM k LEFT JOIN p ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
