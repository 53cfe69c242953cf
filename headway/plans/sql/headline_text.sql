-- The headline figures as text; no row for an empty gold table.
WITH h AS (
  SELECT count(*) AS arrivals,
         CAST(sum(seconds) AS DOUBLE) / count(*) / 60 AS avg_minutes,
         count(DISTINCT station) AS stations,
         CAST(min(seconds) AS DOUBLE) / 60 AS next_minutes
  FROM gold_arrivals)
SELECT format('{:,.1f} min', avg_minutes) AS avg_wait,
       CAST(arrivals AS VARCHAR) AS arrivals,
       CAST(stations AS VARCHAR) AS stations,
       format('{:,.1f} min', next_minutes) AS next_train,
       format('{:,}', arrivals) AS records
FROM h WHERE arrivals > 0
