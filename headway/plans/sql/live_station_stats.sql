-- Count, sum and minimum of waits per station value, the null station included.
SELECT station, count(*) AS n, sum(seconds) AS sum_seconds, min(seconds) AS min_seconds
FROM gold_arrivals GROUP BY station
