-- Gold rows from every landed record whose wait is a JSON integer.
WITH p AS (SELECT record_name, payload, json_valid(payload) AS ok FROM bronze_files),
objs AS (
  SELECT record_name, 0 AS element, payload AS rec FROM p WHERE ok AND json_type(payload) = 'OBJECT'
  UNION ALL
  SELECT record_name, CAST(i AS INTEGER) AS element, json_extract(payload, '$[' || i || ']') AS rec
  FROM (SELECT record_name, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i
        FROM p WHERE ok AND json_type(payload) = 'ARRAY')
  WHERE json_type(json_extract(payload, '$[' || i || ']')) = 'OBJECT'),
r AS (
  SELECT record_name, element, rec, json_type(json_extract(rec, '$.timeToStation')) AS t FROM objs)
SELECT json_extract_string(rec, '$.id') AS arrival_id,
       json_extract_string(rec, '$.lineName') AS line_name,
       json_extract_string(rec, '$.stationName') AS station,
       CAST(json_extract(rec, '$.timeToStation') AS BIGINT) AS seconds
FROM r WHERE t IN ('BIGINT', 'UBIGINT')
