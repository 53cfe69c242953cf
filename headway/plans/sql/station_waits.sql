-- Unrounded mean wait in minutes per non-null station.
SELECT station, CAST(sum(seconds) AS DOUBLE) / count(*) / 60 AS avg_minutes
FROM gold_arrivals WHERE station IS NOT NULL GROUP BY station
