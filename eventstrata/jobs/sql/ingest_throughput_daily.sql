-- Per raw-zone prefix and load date: objects and bytes landed, batches and rows loaded into bronze.
WITH loaded AS (SELECT raw_object_key AS key, count(*) AS rows FROM bronze_events GROUP BY 1),
stored AS (SELECT object_key AS key, size_bytes AS size, true AS stored FROM raw_objects),
per_key AS (SELECT coalesce(s.key, l.key) AS key, s.size, s.stored, l.rows
            FROM stored s FULL OUTER JOIN loaded l ON s.key = l.key)
SELECT CASE WHEN contains(key, '/load_date=') THEN regexp_extract(key, '^(.*?)/load_date=', 1) END AS prefix,
       TRY_CAST(nullif(regexp_extract(key, '/load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1), '') AS DATE) AS load_date,
       count(*) FILTER (WHERE stored IS NOT NULL) AS n_objects,
       coalesce(sum(size), 0) AS landed_bytes,
       count(*) FILTER (WHERE rows IS NOT NULL) AS n_loaded_batches,
       coalesce(sum(rows), 0) AS bronze_rows,
       count(*) FILTER (WHERE stored IS NOT NULL AND rows IS NOT NULL) AS n_objects_loaded
FROM per_key GROUP BY 1, 2
