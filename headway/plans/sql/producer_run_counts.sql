-- Per response: outcome, records sent and elements failed.
WITH r AS (
  SELECT response_id, body,
         CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_responses),
n AS (
  SELECT response_id, reason,
         CASE WHEN reason IS NULL THEN CAST(json_array_length(body) AS BIGINT) END AS elements,
         CASE WHEN reason IS NULL THEN CAST(len(list_filter(json_extract(body, '$[*]'),
                                                            lambda x: json_type(x) = 'OBJECT')) AS BIGINT) END AS objects
  FROM r)
SELECT response_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN objects = 0 OR elements - objects > 10 THEN 'aborted' ELSE 'sent' END AS outcome,
       CASE WHEN reason IS NULL AND objects > 0 AND elements - objects <= 10 THEN objects ELSE 0 END AS sent,
       CASE WHEN reason IS NULL THEN elements - objects ELSE 0 END AS failed
FROM n
