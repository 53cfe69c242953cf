-- Per line: polls, usable responses, rejections by reason, records sent and elements failed.
WITH r AS (
  SELECT lower(regexp_extract(url, '(?i)/line/([^/?#]+)', 1)) AS line_id, body,
         CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_responses),
n AS (
  SELECT line_id, reason,
         CASE WHEN reason IS NULL THEN CAST(len(list_filter(json_extract(body, '$[*]'),
                                                            lambda x: json_type(x) = 'OBJECT')) AS BIGINT) END AS objects,
         CASE WHEN reason IS NULL THEN CAST(json_array_length(body) AS BIGINT) END AS elements
  FROM r)
SELECT line_id, count(*) AS polls,
       count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(*) FILTER (WHERE reason = 'http_error') AS http_errors,
       count(*) FILTER (WHERE reason = 'no_response') AS no_response,
       count(*) FILTER (WHERE reason = 'not_array') AS not_array,
       CAST(coalesce(sum(CASE WHEN objects > 0 AND elements - objects <= 10 THEN objects END), 0) AS BIGINT) AS records_sent,
       CAST(coalesce(sum(elements - objects), 0) AS BIGINT) AS elements_failed
FROM n GROUP BY line_id
