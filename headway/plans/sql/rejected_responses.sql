-- Responses that cannot be ingested, with the reason and the raw body.
WITH r AS (
  SELECT *, CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
                 WHEN http_status <> 200 THEN 'http_error'
                 WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_responses)
SELECT response_id, url, fetched_at, http_status, reason, body FROM r WHERE reason IS NOT NULL
