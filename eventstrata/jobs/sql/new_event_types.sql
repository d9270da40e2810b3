-- First load time and batch of every exact event type.
WITH typed AS (SELECT * FROM bronze_events WHERE event_type IS NOT NULL),
firsts AS (SELECT event_type, min(ingested_at) AS first_ingested_at FROM typed GROUP BY event_type)
SELECT f.event_type, f.first_ingested_at,
       (SELECT min(t.raw_object_key) FROM typed t
         WHERE t.event_type = f.event_type AND t.ingested_at = f.first_ingested_at) AS first_raw_object_key,
       (SELECT count(*) FROM typed t WHERE t.event_type = f.event_type) AS n_rows,
       (SELECT count(DISTINCT raw_object_key) FROM typed t WHERE t.event_type = f.event_type) AS n_batches
FROM firsts f
