-- Gold rows whose station has coordinates.
SELECT g.arrival_id, g.line_name, g.station, g.seconds, CAST(g.seconds AS DOUBLE) / 60 AS minutes, s.lat, s.lon
FROM gold_arrivals g JOIN stations s ON g.station = s.station
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
