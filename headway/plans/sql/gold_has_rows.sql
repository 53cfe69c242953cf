-- Whether gold holds any row.
SELECT EXISTS (SELECT 1 FROM gold_arrivals) AS has_rows
