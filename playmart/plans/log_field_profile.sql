-- Presence, nulls and value kinds of the top-level keys of JSON-object log lines.
WITH objects AS (
  SELECT j AS line FROM (SELECT CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM log_json)
  WHERE json_type(j) = 'OBJECT'),
fields AS (
  SELECT k AS key, json_type(line, '$."' || k || '"') AS t FROM objects, unnest(json_keys(line)) AS u(k))
SELECT key, count(*) AS lines, count(*) FILTER (WHERE t = 'NULL') AS null_lines,
       coalesce(list_sort(list(DISTINCT CASE t WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                                        WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string'
                                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                                        WHEN 'ARRAY' THEN 'array' END) FILTER (WHERE t <> 'NULL')),
                CAST([] AS VARCHAR[])) AS kinds
FROM fields GROUP BY key
