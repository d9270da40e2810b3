-- Silver built only from bronze rows loaded at or before the cutoff.
WITH bronze_then AS (
    SELECT * FROM bronze_events WHERE ingested_at <= TIMESTAMP '2026-02-01 00:00:00'),
silver AS (
    SELECT event_id, event_type, event_ts, payload, raw_object_key, ingested_at, dag_run_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingested_at DESC NULLS LAST, event_ts DESC NULLS LAST,
                     raw_object_key DESC NULLS LAST, dag_run_id DESC NULLS LAST,
                     event_type DESC NULLS LAST, payload DESC NULLS LAST) AS rn
        FROM bronze_then)
    WHERE rn = 1)
SELECT * FROM silver
