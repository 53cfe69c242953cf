-- Hover text per located arrival: station and wait rounded to one decimal.
SELECT g.arrival_id, g.station,
       g.station || '<br>' || CAST(round_even(CAST(g.seconds AS DOUBLE) / 60 * 10, 0) / 10 AS VARCHAR) || ' min' AS label
FROM gold_arrivals g JOIN stations s ON g.station = s.station
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
