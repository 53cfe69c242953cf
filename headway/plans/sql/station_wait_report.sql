-- Per station: arrivals, waits, coordinates and arrivals per band.
WITH per AS (
  SELECT station, count(*) AS arrivals, sum(seconds) AS total, min(seconds) AS shortest,
         count(*) FILTER (WHERE CAST(seconds AS DOUBLE) / 60 < 2) AS red,
         count(*) FILTER (WHERE CAST(seconds AS DOUBLE) / 60 >= 2 AND CAST(seconds AS DOUBLE) / 60 < 5) AS orange,
         count(*) FILTER (WHERE CAST(seconds AS DOUBLE) / 60 >= 5) AS green
  FROM gold_arrivals WHERE station IS NOT NULL GROUP BY station)
SELECT p.station, p.arrivals, CAST(p.total AS DOUBLE) / p.arrivals / 60 AS avg_minutes,
       CAST(p.shortest AS DOUBLE) / 60 AS next_minutes, s.lat, s.lon, p.red, p.orange, p.green
FROM per p LEFT JOIN stations s ON p.station = s.station
