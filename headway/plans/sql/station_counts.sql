-- Arrivals per non-null station.
SELECT station, count(*) AS arrivals FROM gold_arrivals WHERE station IS NOT NULL GROUP BY station
