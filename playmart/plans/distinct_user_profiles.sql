-- Users dimension: distinct profiles and levels seen in plays.
WITH users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL
)
SELECT * FROM users
