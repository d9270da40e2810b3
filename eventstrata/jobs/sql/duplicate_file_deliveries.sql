-- Files whose bytes equal those of an earlier delivered file.
SELECT file_id, first_value(file_id) OVER (PARTITION BY body ORDER BY arrived_at, file_id) AS first_file_id
FROM batch_files
QUALIFY file_id <> first_value(file_id) OVER (PARTITION BY body ORDER BY arrived_at, file_id)
