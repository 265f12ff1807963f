-- Matched songplays rows by the matched record's release decade.
SELECT CASE WHEN r.year IS NOT NULL AND r.year <> 0 THEN CAST(floor(r.year / 10) * 10 AS BIGINT) END AS decade,
       count(*) AS plays, count(DISTINCT CASE WHEN e.userId <> '' THEN e.userId END) AS listeners
FROM listen_events e
JOIN song_records r ON e.song = r.title AND e.artist = r.artist_name AND e.length = r.duration
WHERE e.page = 'NextSong'
GROUP BY 1
