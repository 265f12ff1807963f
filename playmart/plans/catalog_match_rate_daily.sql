-- Per UTC date: plays, plays with at least one exact catalog match, and the rate.
WITH p AS (
  SELECT CAST(make_timestamp(e.ts * 1000) AS DATE) AS date,
         EXISTS (SELECT 1 FROM song_records r
                 WHERE r.title = e.song AND r.artist_name = e.artist AND r.duration = e.length) AS hit
  FROM listen_events e WHERE e.page = 'NextSong')
SELECT date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS rate
FROM p GROUP BY 1
