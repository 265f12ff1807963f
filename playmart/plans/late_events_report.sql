-- Events and plays by lateness in days (file date minus event date).
WITH f AS (SELECT *, try_cast(nullif(regexp_extract(string_split(source_file, '/')[-1], '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS fd, CAST(make_timestamp(ts * 1000) AS DATE) AS ed FROM listen_events)
SELECT CAST(fd - ed AS INTEGER) AS lateness_days, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, min(ed) AS first_event_date, max(ed) AS last_event_date
FROM f GROUP BY 1
