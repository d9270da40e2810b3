-- Attempts, successes, failures and mean duration per start date and task.
SELECT CAST(started_at AS DATE) AS run_date, task_id, count(*) AS attempts,
       count(*) FILTER (WHERE state = 'success') AS succeeded,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS mean_seconds
FROM task_runs WHERE started_at IS NOT NULL GROUP BY 1, 2
