-- Rows, distinct ids and event time range per lineage triple.
SELECT raw_object_key, ingested_at, dag_run_id,
       TRY_CAST(nullif(regexp_extract(raw_object_key, '/load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1), '') AS DATE) AS load_date,
       count(*) AS n_rows, count(DISTINCT event_id) AS n_event_ids,
       min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
FROM bronze_events GROUP BY raw_object_key, ingested_at, dag_run_id
