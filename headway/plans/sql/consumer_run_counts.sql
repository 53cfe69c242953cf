-- Accepted, skipped and rejected deliveries.
WITH m AS (SELECT *, try(decode(value)) AS text FROM topic_messages),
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
  FROM c)
SELECT count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM k
