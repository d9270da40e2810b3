-- Attempts still running six hours or more before the as-of time.
SELECT attempt_id, run_id, task_id, started_at,
       (epoch_us(TIMESTAMP '2026-04-01 00:00:00') - epoch_us(started_at)) / 3600000000.0 AS running_hours
FROM task_runs
WHERE state = 'running' AND started_at IS NOT NULL
  AND epoch_us(TIMESTAMP '2026-04-01 00:00:00') - epoch_us(started_at) >= 21600000000
