WITH tracks AS (
  SELECT DISTINCT sessionId, song, artist FROM listen_events
  WHERE page = 'NextSong' AND sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT a.song AS song_a, a.artist AS artist_a, b.song AS song_b, b.artist AS artist_b, count(*) AS sessions
FROM tracks a JOIN tracks b ON a.sessionId = b.sessionId AND (a.song < b.song OR (a.song = b.song AND a.artist < b.artist))
GROUP BY ALL HAVING count(*) >= 3
