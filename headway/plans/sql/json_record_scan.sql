-- Landed records under a fixed schema, with the wait as a long and as text.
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
SELECT record_name, element,
       json_extract_string(rec, '$.id') AS id,
       json_extract_string(rec, '$.lineName') AS lineName,
       json_extract_string(rec, '$.stationName') AS stationName,
       CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(rec, '$.timeToStation') AS BIGINT) END AS timeToStation,
       json_extract_string(rec, '$.timeToStation') AS tts_text
FROM r
