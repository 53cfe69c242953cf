-- Wait-field status per landed record; payloads without records are unparsable.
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
       CASE WHEN t IS NULL OR t = 'NULL' THEN 'no_seconds'
            WHEN t IN ('BIGINT', 'UBIGINT') THEN 'valid' ELSE 'mistyped' END AS status
FROM r
UNION ALL
SELECT record_name, CAST(NULL AS INTEGER) AS element, 'unparsable' AS status FROM bronze_files b
WHERE NOT EXISTS (SELECT 1 FROM objs o WHERE o.record_name = b.record_name)
