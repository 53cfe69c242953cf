-- Every message of the topic, unchanged.
SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM topic_messages
