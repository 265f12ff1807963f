-- Daily events, errors (404 or page 'Error') and error rate.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS date, count(*) AS events,
       count(*) FILTER (WHERE coalesce(status = 404 OR page = 'Error', false)) AS errors,
       count(*) FILTER (WHERE coalesce(status = 404 OR page = 'Error', false)) / count(*) AS error_rate
FROM listen_events GROUP BY 1
