-- Per non-null line: arrivals, unrounded mean wait, shortest wait and distinct stations.
SELECT line_name, count(*) AS arrivals, CAST(sum(seconds) AS DOUBLE) / count(*) / 60 AS avg_minutes,
       CAST(min(seconds) AS DOUBLE) / 60 AS next_minutes, count(DISTINCT station) AS stations
FROM gold_arrivals WHERE line_name IS NOT NULL GROUP BY line_name
