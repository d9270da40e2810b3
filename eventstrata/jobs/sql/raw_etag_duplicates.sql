-- Objects whose etag is shared, with the key of the first landed copy.
WITH tagged AS (SELECT * FROM raw_objects WHERE etag IS NOT NULL)
SELECT object_key, etag,
       first_value(object_key) OVER (PARTITION BY etag ORDER BY landed_at, object_key) AS first_key,
       count(*) OVER (PARTITION BY etag) AS n_copies
FROM tagged QUALIFY count(*) OVER (PARTITION BY etag) >= 2
