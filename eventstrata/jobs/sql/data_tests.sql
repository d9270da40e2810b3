-- The eight default data tests over silver and gold.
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
gold AS (SELECT event_type, count(*) AS event_count FROM silver GROUP BY event_type)
SELECT 'not_null_silver_event_id' AS test_name, (SELECT count(*) FROM silver WHERE event_id IS NULL) AS failures
UNION ALL SELECT 'not_null_silver_event_type', (SELECT count(*) FROM silver WHERE event_type IS NULL)
UNION ALL SELECT 'not_null_silver_event_ts', (SELECT count(*) FROM silver WHERE event_ts IS NULL)
UNION ALL SELECT 'not_null_gold_event_type', (SELECT count(*) FROM gold WHERE event_type IS NULL)
UNION ALL SELECT 'unique_silver_event_id',
    (SELECT count(*) FROM (SELECT event_id FROM silver WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'unique_gold_event_type',
    (SELECT count(*) FROM (SELECT event_type FROM gold WHERE event_type IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'relationships_silver_event_type',
    (SELECT count(*) FROM silver s WHERE s.event_type IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM gold g WHERE g.event_type = s.event_type))
UNION ALL SELECT 'reconcile_gold_event_count',
    (SELECT abs((SELECT coalesce(sum(event_count), 0) FROM gold) - (SELECT count(*) FROM silver)))
