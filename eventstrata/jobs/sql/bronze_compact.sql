-- Compaction keeps every bronze row unchanged.
SELECT event_id, event_type, event_ts, payload, raw_object_key, ingested_at, dag_run_id FROM bronze_events
