-- Count, sum and minimum of waits per station over the records of every response that publishes.
WITH r AS (
  SELECT response_id, body FROM feed_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (
  SELECT response_id, json_extract(body, '$[' || i || ']') AS element
  FROM (SELECT response_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM r)),
counts AS (
  SELECT response_id, count(*) FILTER (WHERE json_type(element) = 'OBJECT') AS objects,
         count(*) FILTER (WHERE json_type(element) <> 'OBJECT') AS failed
  FROM e GROUP BY response_id),
sent AS (SELECT e.element AS rec FROM e JOIN counts USING (response_id)
         WHERE counts.objects > 0 AND counts.failed <= 10 AND json_type(e.element) = 'OBJECT')
SELECT json_extract_string(rec, '$.stationName') AS station, count(*) AS n,
       CAST(sum(CAST(json_extract(rec, '$.timeToStation') AS BIGINT)) AS BIGINT) AS sum_seconds,
       min(CAST(json_extract(rec, '$.timeToStation') AS BIGINT)) AS min_seconds
FROM sent WHERE json_type(json_extract(rec, '$.timeToStation')) IN ('BIGINT', 'UBIGINT')
GROUP BY ALL
