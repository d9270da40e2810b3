-- Per exact event type: rows, null, empty and 'NULL' payloads, and payload sizes in bytes.
SELECT event_type, count(*) AS n_rows,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE payload = '') AS empty_payloads,
       count(*) FILTER (WHERE payload = 'NULL') AS null_text_payloads,
       coalesce(sum(strlen(payload)), 0) AS total_bytes,
       avg(strlen(payload)) AS avg_bytes,
       max(strlen(payload)) AS max_bytes
FROM bronze_events GROUP BY event_type
