-- Waits in 30 equal bins between the smallest and the largest wait; empty bins omitted.
WITH b AS (SELECT min(seconds) AS lo, max(seconds) AS hi FROM gold_arrivals),
binned AS (
  SELECT CAST(CASE WHEN b.hi > b.lo THEN least(29, ((g.seconds - b.lo) * 30) // (b.hi - b.lo)) ELSE 0 END
              AS INTEGER) AS bin, b.lo, b.hi
  FROM gold_arrivals g, b)
SELECT bin,
       (CAST(lo AS DOUBLE) + CAST(bin AS DOUBLE) * CAST(hi - lo AS DOUBLE) / 30) / 60 AS lo_minutes,
       (CAST(lo AS DOUBLE) + (CAST(bin AS DOUBLE) + 1) * CAST(hi - lo AS DOUBLE) / 30) / 60 AS hi_minutes,
       count(*) AS arrivals
FROM binned GROUP BY bin, lo, hi
