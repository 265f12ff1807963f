-- Upgrades and downgrades per UTC month of the changing event.
WITH s AS (
  SELECT userId, ts, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS LAST, itemInSession NULLS LAST, level) AS prev
  FROM listen_events WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL),
c AS (SELECT userId, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
             CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
             prev = 'free' AND level = 'paid' AS up, prev = 'paid' AND level = 'free' AS down
      FROM s WHERE prev IS NOT NULL)
SELECT year, month, count(*) FILTER (WHERE up) AS upgrades, count(*) FILTER (WHERE down) AS downgrades,
       count(DISTINCT CASE WHEN up THEN userId END) AS users_upgraded
FROM c WHERE up OR down GROUP BY 1, 2
