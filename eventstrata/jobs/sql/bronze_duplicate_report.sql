-- Event ids loaded more than once, with batches, versions and load span.
SELECT event_id, count(*) AS n_rows, count(DISTINCT raw_object_key) AS n_batches,
       count(DISTINCT (event_type, event_ts, payload)) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_events GROUP BY event_id HAVING count(*) >= 2
