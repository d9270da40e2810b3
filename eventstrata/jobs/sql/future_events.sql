-- Bronze rows whose event time lies after their load time.
SELECT event_id, event_type, event_ts, raw_object_key, ingested_at,
       (epoch_us(event_ts) - epoch_us(ingested_at)) / 1000000.0 AS ahead_seconds
FROM bronze_events WHERE event_ts > ingested_at
