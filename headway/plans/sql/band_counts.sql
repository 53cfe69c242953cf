-- Located arrivals per proximity band.
SELECT CASE WHEN CAST(g.seconds AS DOUBLE) / 60 < 2 THEN 'red'
            WHEN CAST(g.seconds AS DOUBLE) / 60 < 5 THEN 'orange' ELSE 'green' END AS color,
       count(*) AS arrivals
FROM gold_arrivals g JOIN stations s ON g.station = s.station
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
GROUP BY 1
