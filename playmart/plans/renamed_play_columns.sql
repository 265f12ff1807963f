-- Play columns under the fact table's names.
SELECT userId AS user_id, sessionId AS session_id, userAgent AS user_agent, level, location
FROM listen_events WHERE page = 'NextSong'
