-- The ten stations with the shortest unrounded mean wait, shown to one decimal.
WITH w AS (SELECT station, CAST(sum(seconds) AS DOUBLE) / count(*) / 60 AS avg_minutes
           FROM gold_arrivals WHERE station IS NOT NULL GROUP BY station)
SELECT station, round_even(avg_minutes * 10, 0) / 10 AS avg_minutes
FROM w ORDER BY w.avg_minutes, station LIMIT 10
