-- Non-null gold station spellings with no exactly equal dimension name.
SELECT g.station, count(*) AS arrivals
FROM gold_arrivals g
WHERE g.station IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station = g.station)
GROUP BY g.station
