-- Silver over the bronze rows that remain once runs are removed whose last tests task failed.
WITH failed AS (
    SELECT run_id FROM task_runs WHERE task_id = 'test_medallion_models'
    GROUP BY run_id HAVING arg_max(state, (try_number, attempt_id)) = 'failed')
SELECT event_id, event_type, event_ts, payload, raw_object_key, ingested_at, dag_run_id
FROM bronze_events WHERE dag_run_id NOT IN (SELECT run_id FROM failed)
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY ingested_at DESC NULLS LAST, event_ts DESC NULLS LAST, raw_object_key DESC NULLS LAST,
                                    dag_run_id DESC NULLS LAST, event_type DESC NULLS LAST, payload DESC NULLS LAST) = 1
