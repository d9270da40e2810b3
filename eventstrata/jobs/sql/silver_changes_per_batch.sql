-- Per load batch in load order: rows, ids seen for the first time, ids seen before.
WITH batches AS (
    SELECT raw_object_key, ingested_at, count(*) AS n_rows,
           row_number() OVER (ORDER BY ingested_at, raw_object_key) AS batch_seq
    FROM bronze_events GROUP BY raw_object_key, ingested_at),
pairs AS (
    SELECT DISTINCT b.event_id, s.batch_seq
    FROM bronze_events b JOIN batches s USING (raw_object_key, ingested_at)),
firsts AS (SELECT event_id, min(batch_seq) AS first_seq FROM pairs GROUP BY event_id)
SELECT s.batch_seq, s.raw_object_key, s.ingested_at, s.n_rows,
       count(p.event_id) FILTER (WHERE p.batch_seq = f.first_seq) AS new_ids,
       count(p.event_id) FILTER (WHERE p.batch_seq > f.first_seq) AS updated_ids
FROM batches s LEFT JOIN pairs p ON p.batch_seq = s.batch_seq LEFT JOIN firsts f ON f.event_id = p.event_id
GROUP BY s.batch_seq, s.raw_object_key, s.ingested_at, s.n_rows
