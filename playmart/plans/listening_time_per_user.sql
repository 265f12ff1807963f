-- Listening time, plays and distinct tracks per user id among plays.
SELECT userId AS user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS seconds,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
