-- The ten smallest waits, rounded to one decimal after the selection.
SELECT station, line_name, round_even(CAST(seconds AS DOUBLE) / 60 * 10, 0) / 10 AS minutes
FROM (SELECT * FROM gold_arrivals
      ORDER BY seconds, arrival_id NULLS LAST, station NULLS LAST, line_name NULLS LAST LIMIT 10)
