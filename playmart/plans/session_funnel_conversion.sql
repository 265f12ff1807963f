WITH entry AS (
  SELECT sessionId, min({'ts': ts, 'i': itemInSession, 'level': level}) AS e
  FROM listen_events WHERE page = 'Upgrade' GROUP BY sessionId
), submit AS (
  SELECT sessionId, max({'ts': ts, 'i': itemInSession}) AS s
  FROM listen_events WHERE page = 'Submit Upgrade' GROUP BY sessionId
)
SELECT CAST(year(make_timestamp(e.ts * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(e.ts * 1000)) AS INTEGER) AS month,
       e.level AS level, count(*) AS sessions, count(*) FILTER (s > {'ts': e.ts, 'i': e.i}) AS converted,
       count(*) FILTER (s > {'ts': e.ts, 'i': e.i}) / count(*) AS conversion
FROM entry LEFT JOIN submit ON entry.sessionId IS NOT DISTINCT FROM submit.sessionId
GROUP BY 1, 2, 3
