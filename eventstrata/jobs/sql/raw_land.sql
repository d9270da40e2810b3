-- Raw key, load date and size of every delivered file.
SELECT file_id,
       CASE WHEN target = 'dev' THEN 'dev/dev_local/raw/sample_events' ELSE 'raw/sample_events' END
         || '/load_date=' || strftime(arrived_at, '%Y-%m-%d')
         || '/sample_events_' || strftime(arrived_at, '%Y%m%dT%H%M%S%f') || '.csv' AS raw_object_key,
       CAST(arrived_at AS DATE) AS load_date, octet_length(body) AS size_bytes
FROM batch_files
