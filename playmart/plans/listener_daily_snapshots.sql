WITH events AS (
  SELECT userId, ts, level, page, CAST(epoch_ms(ts) AS DATE) AS day FROM (
    SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events WHERE userId <> '')
), daily AS (
  SELECT userId, day, count(*) FILTER (page = 'NextSong') AS plays, max((ts, level)) AS latest FROM events GROUP BY ALL
), dates AS (
  SELECT userId, CAST(unnest(generate_series(min(day), (SELECT max(CAST(epoch_ms(ts) AS DATE)) FROM listen_events), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY userId
), seen AS (
  SELECT d.userId, d.day, a.plays, a.latest, a.day AS active FROM dates d LEFT JOIN daily a USING (userId, day)
)
SELECT userId AS user_id, day AS date, CAST(coalesce(sum(plays) OVER week, 0) AS BIGINT) AS plays_7,
       CAST(coalesce(sum(plays) OVER month, 0) AS BIGINT) AS plays_28, count(active) OVER month AS active_days_28,
       CAST(day - max(active) OVER so_far AS BIGINT) AS idle_days, (max(latest) OVER so_far)[2] AS level
FROM seen
WINDOW week AS (PARTITION BY userId ORDER BY day ROWS 6 PRECEDING), month AS (PARTITION BY userId ORDER BY day ROWS 27 PRECEDING),
       so_far AS (PARTITION BY userId ORDER BY day ROWS UNBOUNDED PRECEDING)
