-- Lineage names from the message time, partition and offset.
SELECT partition, "offset", "timestamp",
       'arrivals_raw_' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S%f') || '_p' || CAST(partition AS VARCHAR)
       || '_o' || CAST("offset" AS VARCHAR) || '.json' AS record_name
FROM topic_messages
