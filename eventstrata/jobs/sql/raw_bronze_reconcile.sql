-- Keys on one side only: archived but not loaded, or loaded without an archive.
WITH loaded AS (SELECT raw_object_key AS object_key, count(*) AS bronze_rows FROM bronze_events GROUP BY 1)
SELECT o.object_key, 'not_loaded' AS status, 0 AS bronze_rows, o.size_bytes
FROM raw_objects o WHERE o.object_key NOT IN (SELECT object_key FROM loaded)
UNION ALL
SELECT l.object_key, 'missing_object', l.bronze_rows, NULL
FROM loaded l WHERE l.object_key NOT IN (SELECT object_key FROM raw_objects)
