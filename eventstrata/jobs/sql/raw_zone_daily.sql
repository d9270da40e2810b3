-- Objects, bytes and landing range per raw-zone prefix and load date.
SELECT CASE WHEN contains(object_key, '/load_date=') THEN regexp_extract(object_key, '^(.*?)/load_date=', 1) END AS prefix,
       TRY_CAST(nullif(regexp_extract(object_key, '/load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1), '') AS DATE) AS load_date,
       count(*) AS n_objects, sum(size_bytes) AS total_bytes,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_objects GROUP BY 1, 2
