-- Listeners who cancelled, with activity and last level before cancelling.
WITH e AS (SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> ''),
ch AS (SELECT userId, min(ts) AS churn_ts FROM e WHERE page = 'Cancellation Confirmation' GROUP BY 1),
st AS (SELECT userId, min(ts) AS first_ts, count(*) FILTER (WHERE page = 'NextSong') AS plays,
              count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS active_days
       FROM e GROUP BY 1),
lv AS (SELECT userId, level FROM (
         SELECT e.userId, e.level, row_number() OVER (PARTITION BY e.userId ORDER BY e.ts DESC, e.level DESC) AS rn
         FROM e JOIN ch USING (userId) WHERE e.ts <= ch.churn_ts AND e.level IS NOT NULL) WHERE rn = 1)
SELECT ch.userId AS user_id, make_timestamp(ch.churn_ts * 1000) AS churn_time,
       make_timestamp(st.first_ts * 1000) AS first_seen, st.plays, st.active_days, lv.level AS last_level
FROM ch JOIN st USING (userId) LEFT JOIN lv USING (userId)
