-- The 10 most played matched songs of each month, ties kept.
WITH songplays AS (
  SELECT make_timestamp(e.ts * 1000) AS start_time, e.userId AS user_id, e.level,
         r.song_id, r.artist_id, e.sessionId AS session_id, e.location,
         e.userAgent AS user_agent,
         CAST(year(make_timestamp(e.ts * 1000)) AS INTEGER) AS year,
         CAST(month(make_timestamp(e.ts * 1000)) AS INTEGER) AS month
  FROM listen_events e
  LEFT JOIN song_records r
    ON e.song = r.title AND e.artist = r.artist_name AND e.length = r.duration
  WHERE e.page = 'NextSong'
),
agg AS (SELECT year, month, song_id, count(*) AS plays FROM songplays WHERE song_id IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS INTEGER) AS rank FROM agg)
SELECT year, month, song_id, plays, rank FROM ranked WHERE rank <= 10
