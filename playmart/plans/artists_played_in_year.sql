-- Artist names of wide rows played in 2018.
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
artist_one AS (
  SELECT artist_id, artist_latitude, artist_longitude, artist_location, artist_name, year, num_songs
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY artist_id
      ORDER BY year DESC NULLS LAST, artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
               artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST, num_songs ASC NULLS LAST) AS rn
    FROM song_records WHERE artist_id IS NOT NULL)
  WHERE rn = 1
),
wide AS (
  SELECT p.*, s.title, s.duration, s.year AS song_year, s.artist_id AS song_artist_id,
         a.artist_name, a.artist_location, a.artist_latitude, a.artist_longitude,
         a.year AS artist_year, a.num_songs
  FROM songplays p
  LEFT JOIN (SELECT * FROM song_records WHERE song_id IS NOT NULL) s ON p.song_id = s.song_id
  LEFT JOIN artist_one a ON p.artist_id = a.artist_id
)
SELECT artist_name FROM wide WHERE year = 2018
