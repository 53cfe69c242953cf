-- Arrivals, unrounded mean wait, distinct stations and shortest wait over gold.
SELECT count(*) AS arrivals,
       CAST(sum(seconds) AS DOUBLE) / count(*) / 60 AS avg_minutes,
       count(DISTINCT station) AS stations,
       CAST(min(seconds) AS DOUBLE) / 60 AS next_minutes
FROM gold_arrivals
