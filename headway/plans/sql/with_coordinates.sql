-- Every gold row with minutes and the exactly matching station's coordinates.
SELECT g.arrival_id, g.line_name, g.station, g.seconds, CAST(g.seconds AS DOUBLE) / 60 AS minutes, s.lat, s.lon
FROM gold_arrivals g LEFT JOIN stations s ON g.station = s.station
