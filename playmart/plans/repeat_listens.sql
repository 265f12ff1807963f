-- Songs a listener played at least 5 times.
SELECT userId AS user_id, song, artist, count(*) AS plays,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play,
       count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS days
FROM listen_events
WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' AND song IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
