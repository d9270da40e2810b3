-- Silver rows per event date and exact event type.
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
SELECT CAST(event_ts AS DATE) AS event_date, event_type, count(*) AS event_count
FROM silver WHERE event_ts IS NOT NULL GROUP BY 1, 2
