-- Messages older than some message at a smaller offset of the same partition.
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp FROM feed_messages),
a AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM m)
SELECT topic, partition, "offset", timestamp, CAST(epoch_us(ahead) - epoch_us(timestamp) AS DOUBLE) / 1e6 AS lag_seconds
FROM a WHERE timestamp < ahead
