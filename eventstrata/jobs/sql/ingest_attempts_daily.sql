-- Ingest attempts, retries, failures and loaded batches per load date and target.
SELECT coalesce(try_cast(nullif(regexp_extract(raw_object_key, 'load_date=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE),
                CAST(started_at AS DATE)) AS load_date,
       target, count(*) AS attempts, count(*) FILTER (try_number > 1) AS retries, count(*) FILTER (state = 'failed') AS failures,
       count(DISTINCT raw_object_key) FILTER (raw_object_key IN (SELECT raw_object_key FROM bronze_events)) AS loaded_batches
FROM task_runs LEFT JOIN attempt_outputs USING (attempt_id)
WHERE task_id = 'ingest_sample_events'
GROUP BY ALL
