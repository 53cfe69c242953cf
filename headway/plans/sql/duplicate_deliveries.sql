-- Messages delivered more than once, with their delivery count.
SELECT topic, partition, "offset", count(*) AS deliveries FROM topic_messages
GROUP BY topic, partition, "offset" HAVING count(*) > 1
