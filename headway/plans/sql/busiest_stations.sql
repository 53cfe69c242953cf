-- The ten stations with the most arrivals, ties by name.
SELECT station, count(*) AS arrivals FROM gold_arrivals WHERE station IS NOT NULL
GROUP BY station ORDER BY arrivals DESC, station LIMIT 10
