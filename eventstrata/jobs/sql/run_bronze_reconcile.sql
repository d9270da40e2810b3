-- Each run's final ingest verdict against the bronze rows it left.
WITH runs AS (SELECT DISTINCT run_id FROM task_runs),
ingest AS (
    SELECT run_id, state AS ingest_state FROM task_runs WHERE task_id = 'ingest_sample_events'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY try_number DESC, attempt_id DESC) = 1),
loaded AS (SELECT dag_run_id AS run_id, count(*) AS bronze_rows FROM bronze_events GROUP BY 1),
recorded AS (
    SELECT r.run_id, i.ingest_state, coalesce(l.bronze_rows, 0) AS bronze_rows
    FROM runs r LEFT JOIN ingest i USING (run_id) LEFT JOIN loaded l USING (run_id))
SELECT run_id, ingest_state, bronze_rows,
       CASE WHEN ingest_state IS DISTINCT FROM 'success' AND bronze_rows > 0 THEN 'loaded_but_failed'
            WHEN ingest_state = 'success' AND bronze_rows = 0 THEN 'success_without_rows'
            ELSE 'ok' END AS status
FROM recorded
UNION ALL
SELECT run_id, NULL, bronze_rows, 'no_run_record' FROM loaded WHERE run_id NOT IN (SELECT run_id FROM runs)
