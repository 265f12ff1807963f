-- Song ids held by two or more catalog records.
SELECT song_id, count(*) AS records,
       count(DISTINCT (song_id, title, duration, year, artist_id, artist_name, artist_location,
                       artist_latitude, artist_longitude, num_songs)) AS distinct_rows,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), CAST([] AS VARCHAR[])) AS titles,
       coalesce(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), CAST([] AS BIGINT[])) AS years,
       coalesce(list_sort(list(DISTINCT duration) FILTER (WHERE duration IS NOT NULL)), CAST([] AS DOUBLE[])) AS durations
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) >= 2
