-- The markers of the red band.
WITH m AS (
  SELECT g.arrival_id, g.station, s.lat, s.lon, CAST(g.seconds AS DOUBLE) / 60 AS minutes
  FROM gold_arrivals g JOIN stations s ON g.station = s.station
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
c AS (SELECT *, greatest(10.0, least(50.0, 50.0 - 2.0 * minutes)) AS size,
             CASE WHEN minutes < 2 THEN 'red' WHEN minutes < 5 THEN 'orange' ELSE 'green' END AS color
      FROM m)
SELECT arrival_id, station, lat, lon, minutes, size, color, '< 2 min' AS legend
FROM c WHERE color = 'red'
