-- Plays, listeners and share of plays per user agent.
SELECT userAgent AS user_agent, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) / (SELECT count(*) FROM listen_events WHERE page = 'NextSong') AS share
FROM listen_events WHERE page = 'NextSong' GROUP BY 1
