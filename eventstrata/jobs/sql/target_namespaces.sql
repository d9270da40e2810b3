-- Catalog, schema, raw prefix and bronze table name of every target, with name safety.
WITH resolved AS (
    SELECT target, coalesce(target = 'dev', false) AS is_dev,
           coalesce(catalog_name, CASE WHEN target = 'dev' THEN 'iceberg_dev' ELSE 'iceberg' END) AS catalog,
           coalesce(schema_name, CASE WHEN target = 'dev' THEN 'dev_local' ELSE 'ops_smoke' END) AS schema,
           raw_prefix
    FROM load_targets),
checked AS (
    SELECT *, coalesce(regexp_full_match(catalog, '[A-Za-z_][A-Za-z0-9_]*\n?')
                       AND regexp_full_match(schema, '[A-Za-z_][A-Za-z0-9_]*\n?'), false) AS valid
    FROM resolved)
SELECT target, is_dev, catalog, schema,
       regexp_replace(coalesce(raw_prefix, CASE WHEN is_dev THEN 'dev/' || schema || '/raw/sample_events'
                                                ELSE 'raw/sample_events' END), '/+$', '') AS raw_prefix,
       valid,
       CASE WHEN valid THEN catalog || '.' || schema || '.bronze_sample_events' END AS bronze_table
FROM checked
