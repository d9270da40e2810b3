-- Batches and rows per load date taken from the raw object key.
SELECT TRY_CAST(nullif(regexp_extract(raw_object_key, '/load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1), '') AS DATE) AS load_date,
       count(DISTINCT raw_object_key) AS n_batches, count(*) AS n_rows
FROM bronze_events GROUP BY 1
