-- Batches whose row multiset equals that of an earlier batch.
WITH batches AS (
    SELECT raw_object_key, min(ingested_at) AS ingested_at, count(*) AS n_rows,
           list((event_id, event_type, event_ts, payload)
                ORDER BY event_id NULLS FIRST, event_type NULLS FIRST, event_ts NULLS FIRST, payload NULLS FIRST) AS content
    FROM bronze_events GROUP BY raw_object_key),
ranked AS (
    SELECT *, first_value(raw_object_key) OVER (PARTITION BY content ORDER BY ingested_at, raw_object_key) AS original_key
    FROM batches)
SELECT raw_object_key, original_key, n_rows FROM ranked WHERE raw_object_key <> original_key
