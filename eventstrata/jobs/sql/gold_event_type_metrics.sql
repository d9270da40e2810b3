-- Gold: per exact event type, silver rows and first and last event time.
WITH silver AS (
    SELECT event_id, event_type, event_ts, payload, raw_object_key, ingested_at, dag_run_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingested_at DESC NULLS LAST, event_ts DESC NULLS LAST,
                     raw_object_key DESC NULLS LAST, dag_run_id DESC NULLS LAST,
                     event_type DESC NULLS LAST, payload DESC NULLS LAST) AS rn
        FROM bronze_events)
    WHERE rn = 1)
SELECT event_type, count(*) AS event_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM silver GROUP BY event_type
