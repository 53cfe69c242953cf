-- Located arrivals per station, with coordinates and hover text.
SELECT g.station, s.lat, s.lon, count(*) AS arrivals,
       g.station || '<br>Arrivals: ' || CAST(count(*) AS VARCHAR) AS label
FROM gold_arrivals g JOIN stations s ON g.station = s.station
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
GROUP BY g.station, s.lat, s.lon
