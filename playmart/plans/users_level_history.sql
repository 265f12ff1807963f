-- Each listener's continuous periods at one level.
WITH e AS (SELECT userId, ts, level FROM listen_events
           WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL),
o AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM e),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY ts, level ROWS UNBOUNDED PRECEDING) AS run FROM o),
p AS (SELECT userId, run, min(level) AS level, min(ts) AS from_ts, count(*) AS events FROM r GROUP BY 1, 2)
SELECT userId AS user_id, level, make_timestamp(from_ts * 1000) AS valid_from,
       make_timestamp(lead(from_ts) OVER (PARTITION BY userId ORDER BY run) * 1000) AS valid_to,
       lead(from_ts) OVER (PARTITION BY userId ORDER BY run) IS NULL AS is_current, events
FROM p
