-- Gold written and read back is gold itself.
SELECT arrival_id, line_name, station, seconds FROM gold_arrivals
