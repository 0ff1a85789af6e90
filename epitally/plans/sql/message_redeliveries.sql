-- Messages delivered more than once.
SELECT topic, partition, "offset", CAST(count(*) AS BIGINT) AS copies FROM feed_messages GROUP BY ALL HAVING count(*) >= 2
