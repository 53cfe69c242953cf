-- Usable responses and the reason others are rejected.
WITH r AS (
  SELECT response_id,
         CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_responses)
SELECT response_id, reason IS NULL AS usable, reason FROM r
