-- Event ids held under two or more distinct event types.
SELECT event_id, count(DISTINCT event_type) AS n_types,
       list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)) AS event_types,
       count(*) AS n_rows
FROM bronze_events GROUP BY event_id HAVING count(DISTINCT event_type) >= 2
