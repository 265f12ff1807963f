WITH plays AS (
  SELECT ts, CAST(floor(length) AS BIGINT) * 1000 AS lasts FROM (
    SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events
    WHERE page = 'NextSong' AND length >= 1 AND isfinite(length))
), days AS (
  SELECT ts // 86400000 AS day, count(*) AS plays FROM plays GROUP BY ALL
), changes AS (
  SELECT moment, sum(n) AS n FROM (
    SELECT ts AS moment, 1 AS n FROM plays
    UNION ALL SELECT ts + lasts, -1 FROM plays
    UNION ALL SELECT day * 86400000, 0 FROM days) GROUP BY moment
), running AS (
  SELECT moment, moment // 86400000 AS day, sum(n) OVER (ORDER BY moment) AS playing FROM changes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY playing DESC, moment) AS place FROM running
)
SELECT CAST(epoch_ms(r.moment - r.moment % 86400000) AS DATE) AS date, d.plays, CAST(r.playing AS BIGINT) AS peak_plays, epoch_ms(r.moment) AS peak_time
FROM ranked r JOIN days d USING (day) WHERE place = 1
