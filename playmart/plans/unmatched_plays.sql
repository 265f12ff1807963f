-- Played (song, artist) pairs with no exact catalog record.
SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(DISTINCT length) AS lengths
FROM listen_events e
WHERE page = 'NextSong' AND song IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM song_records r
                  WHERE r.title = e.song AND r.artist_name = e.artist AND r.duration = e.length)
GROUP BY 1, 2
ORDER BY plays DESC, song ASC NULLS LAST, artist ASC NULLS LAST
