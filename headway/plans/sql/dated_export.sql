-- Every gold row with the year, month and day of today's UTC date.
SELECT arrival_id, line_name, station, seconds,
       CAST(year(CAST(timezone('UTC', now()) AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(timezone('UTC', now()) AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST(timezone('UTC', now()) AS DATE)) AS INTEGER) AS day
FROM gold_arrivals
