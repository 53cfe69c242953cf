-- Predictions and mean wait per hour and line; a message delivered again counts once.
WITH once AS (SELECT DISTINCT * FROM topic_messages),
m AS (SELECT *, try(decode(value)) AS text FROM once),
c AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN text IS NULL THEN 'bad_utf8'
              WHEN NOT json_valid(text) THEN 'bad_json'
              WHEN json_type(text) = 'NULL' THEN 'json_null'
              WHEN json_type(text) = 'OBJECT' THEN NULL
              WHEN json_type(text) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(text, '$[*]'),
                                                             lambda x: json_type(x) = 'OBJECT')), true) THEN NULL
              ELSE 'not_record' END AS reason
  FROM m),
k AS (
  SELECT *, CASE WHEN reason IS NULL THEN 'accepted'
                 WHEN reason IN ('null', 'empty', 'json_null') THEN 'skipped'
                 ELSE 'rejected' END AS status
  FROM c),
objs AS (
  SELECT timestamp, text AS rec FROM k WHERE status = 'accepted' AND json_type(text) = 'OBJECT'
  UNION ALL
  SELECT timestamp, json_extract(text, '$[' || i || ']') AS rec
  FROM (SELECT timestamp, text, unnest(range(CAST(json_array_length(text) AS BIGINT))) AS i
        FROM k WHERE status = 'accepted' AND json_type(text) = 'ARRAY')
  WHERE json_type(json_extract(text, '$[' || i || ']')) = 'OBJECT')
SELECT date_trunc('hour', timestamp) AS hour, json_extract_string(rec, '$.lineName') AS line_name, count(*) AS predictions,
       CAST(sum(CAST(json_extract(rec, '$.timeToStation') AS BIGINT)) AS DOUBLE) / count(*) / 60 AS avg_minutes
FROM objs WHERE json_type(json_extract(rec, '$.timeToStation')) IN ('BIGINT', 'UBIGINT')
GROUP BY ALL
