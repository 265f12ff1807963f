WITH plays AS (
  SELECT userId, song, artist, length, CAST(epoch_ms(ts) AS DATE) AS day, CAST(year(epoch_ms(ts)) AS INTEGER) AS year FROM (
    SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events WHERE page = 'NextSong' AND userId <> '')
), artists AS (
  SELECT year, userId, artist, count(*) AS n FROM plays WHERE artist IS NOT NULL GROUP BY ALL
), fans AS (
  SELECT *, rank() OVER (PARTITION BY year, artist ORDER BY n DESC) AS fan_rank,
         row_number() OVER (PARTITION BY year, userId ORDER BY n DESC, artist) AS place,
         count(*) OVER (PARTITION BY year, userId) AS artists FROM artists
), songs AS (
  SELECT *, row_number() OVER (PARTITION BY year, userId ORDER BY n DESC, song, artist) AS place FROM (
    SELECT year, userId, song, artist, count(*) AS n FROM plays WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL)
), runs AS (
  SELECT year, userId, day - CAST(row_number() OVER (PARTITION BY year, userId ORDER BY day) AS INTEGER) AS run
  FROM (SELECT DISTINCT year, userId, day FROM plays)
), streaks AS (
  SELECT year, userId, max(n) AS longest FROM (SELECT year, userId, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL
), totals AS (
  SELECT year, userId, count(*) AS plays, sum(CASE WHEN isfinite(length) THEN length ELSE 0 END) / 60 AS minutes FROM plays GROUP BY ALL
)
SELECT t.userId AS user_id, t.year, t.plays, t.minutes, coalesce(f.artists, 0) AS artists, f.artist AS top_artist, f.fan_rank,
       s.song AS top_song, s.artist AS top_song_artist, k.longest AS longest_streak
FROM totals t LEFT JOIN fans f ON f.year = t.year AND f.userId = t.userId AND f.place = 1
LEFT JOIN songs s ON s.year = t.year AND s.userId = t.userId AND s.place = 1
JOIN streaks k ON k.year = t.year AND k.userId = t.userId
