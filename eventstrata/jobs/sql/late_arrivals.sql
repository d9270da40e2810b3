-- Per load batch: rows loaded more than 24 hours after their event time, and the worst delay.
WITH d AS (
    SELECT raw_object_key, ingested_at, epoch_us(ingested_at) - epoch_us(event_ts) AS delay_us
    FROM bronze_events WHERE event_ts IS NOT NULL)
SELECT raw_object_key, ingested_at, count(*) FILTER (WHERE delay_us > 86400000000) AS late_rows,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY raw_object_key, ingested_at
HAVING count(*) FILTER (WHERE delay_us > 86400000000) > 0
