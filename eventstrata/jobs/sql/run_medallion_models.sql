-- Row counts of the stored silver and gold tables.
WITH silver AS (
    SELECT event_id, event_type, event_ts, payload, raw_object_key, ingested_at, dag_run_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingested_at DESC NULLS LAST, event_ts DESC NULLS LAST,
                     raw_object_key DESC NULLS LAST, dag_run_id DESC NULLS LAST,
                     event_type DESC NULLS LAST, payload DESC NULLS LAST) AS rn
        FROM bronze_events)
    WHERE rn = 1),
gold AS (SELECT event_type FROM silver GROUP BY event_type)
SELECT 'silver_sample_events' AS model, (SELECT count(*) FROM silver) AS row_count
UNION ALL
SELECT 'gold_event_type_metrics', (SELECT count(*) FROM gold)
