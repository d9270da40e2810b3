-- Event ids held in two or more spellings that differ only by letter case.
SELECT lower(event_id) AS normal_id, count(DISTINCT event_id) AS n_spellings,
       list_sort(list(DISTINCT event_id)) AS spellings, count(*) AS n_rows
FROM bronze_events WHERE event_id IS NOT NULL
GROUP BY lower(event_id) HAVING count(DISTINCT event_id) >= 2
