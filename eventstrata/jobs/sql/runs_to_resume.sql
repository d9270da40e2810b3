-- Unfinished runs with nothing running, and the task to restart from.
WITH latest AS (
    SELECT run_id, task_id, state FROM task_runs
    QUALIFY row_number() OVER (PARTITION BY run_id, task_id ORDER BY try_number DESC, attempt_id DESC) = 1),
per_run AS (
    SELECT run_id,
           max(state) FILTER (WHERE task_id = 'ingest_sample_events') AS s0,
           max(state) FILTER (WHERE task_id = 'run_medallion_models') AS s1,
           max(state) FILTER (WHERE task_id = 'test_medallion_models') AS s2,
           count(*) FILTER (WHERE state <> 'success') AS n_unfinished,
           count(*) FILTER (WHERE state = 'running') AS n_running
    FROM latest GROUP BY run_id),
chosen AS (
    SELECT run_id,
           CASE WHEN s0 IS DISTINCT FROM 'success' THEN 'ingest_sample_events'
                WHEN s1 IS DISTINCT FROM 'success' THEN 'run_medallion_models'
                WHEN s2 IS DISTINCT FROM 'success' THEN 'test_medallion_models' END AS resume_task
    FROM per_run WHERE n_unfinished > 0 AND n_running = 0)
SELECT c.run_id, (SELECT max(target) FROM task_runs t WHERE t.run_id = c.run_id) AS target, c.resume_task,
       (SELECT count(*) FROM task_runs t WHERE t.run_id = c.run_id AND t.task_id = c.resume_task AND t.state = 'failed') AS failed_tries
FROM chosen c
