-- Every dashboard entry over gold: headline figures, histogram, rankings, smallest waits and markers per station.
WITH h AS (SELECT count(*) AS arrivals, avg(seconds) / 60 AS avg_minutes, count(DISTINCT station) AS stations,
                  min(seconds) / 60 AS next_minutes FROM gold_arrivals HAVING count(*) > 0),
b AS (SELECT min(seconds) AS lo, max(seconds) AS hi FROM gold_arrivals),
s AS (SELECT station, count(*) AS n, CAST(sum(seconds) AS DOUBLE) / count(*) / 60 AS mean
      FROM gold_arrivals WHERE station IS NOT NULL GROUP BY station),
entries AS (
  SELECT 'headline' AS panel, unnest(['arrivals', 'avg_minutes', 'stations', 'next_minutes']) AS item,
         unnest([arrivals, avg_minutes, stations, next_minutes]) AS value FROM h
  UNION ALL BY NAME
  SELECT 'histogram' AS panel,
         CAST(CASE WHEN hi > lo THEN least(29, ((seconds - lo) * 30) // (hi - lo)) ELSE 0 END AS VARCHAR) AS item, count(*) AS value
  FROM gold_arrivals, b GROUP BY ALL
  UNION ALL BY NAME (SELECT 'busiest' AS panel, station AS item, n AS value FROM s ORDER BY n DESC, station LIMIT 10)
  UNION ALL BY NAME (SELECT 'shortest' AS panel, station AS item, mean AS value FROM s ORDER BY mean, station LIMIT 10)
  UNION ALL BY NAME
  (SELECT 'next' AS panel, station AS item, line_name AS detail, seconds / 60 AS value FROM gold_arrivals
   ORDER BY seconds, arrival_id NULLS LAST, station NULLS LAST, line_name NULLS LAST LIMIT 10)
  UNION ALL BY NAME
  SELECT 'map' AS panel, station AS item, CASE WHEN seconds < 120 THEN 'red' WHEN seconds < 300 THEN 'orange' ELSE 'green' END AS detail,
         lat, lon, count(*) AS value
  FROM gold_arrivals JOIN stations USING (station) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
SELECT panel, item, detail, lat, lon, CAST(value AS DOUBLE) AS value FROM entries
