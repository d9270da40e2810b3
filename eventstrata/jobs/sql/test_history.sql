-- The default data tests recomputed from scratch over bronze batches 1..k, for every k.
WITH batches AS (
    SELECT raw_object_key, ingested_at,
           row_number() OVER (ORDER BY ingested_at, raw_object_key) AS batch_seq
    FROM bronze_events GROUP BY raw_object_key, ingested_at),
seqd AS (SELECT b.*, s.batch_seq AS own_seq FROM bronze_events b JOIN batches s USING (raw_object_key, ingested_at)),
upto AS (SELECT s.batch_seq AS step, r.* FROM batches s JOIN seqd r ON r.own_seq <= s.batch_seq),
silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY step, event_id
            ORDER BY ingested_at DESC NULLS LAST, event_ts DESC NULLS LAST,
                     raw_object_key DESC NULLS LAST, dag_run_id DESC NULLS LAST,
                     event_type DESC NULLS LAST, payload DESC NULLS LAST) AS rn
        FROM upto)
    WHERE rn = 1),
gold AS (SELECT step, event_type, count(*) AS event_count FROM silver GROUP BY step, event_type),
per_step AS (
    SELECT s.batch_seq AS step, s.raw_object_key,
        (SELECT count(*) FROM silver v WHERE v.step = s.batch_seq AND v.event_id IS NULL) AS t1,
        (SELECT count(*) FROM silver v WHERE v.step = s.batch_seq AND v.event_type IS NULL) AS t2,
        (SELECT count(*) FROM silver v WHERE v.step = s.batch_seq AND v.event_ts IS NULL) AS t3,
        (SELECT count(*) FROM gold g WHERE g.step = s.batch_seq AND g.event_type IS NULL) AS t4,
        (SELECT count(*) FROM (SELECT event_id FROM silver v WHERE v.step = s.batch_seq AND event_id IS NOT NULL
                               GROUP BY event_id HAVING count(*) > 1)) AS t5,
        (SELECT count(*) FROM (SELECT event_type FROM gold g WHERE g.step = s.batch_seq AND event_type IS NOT NULL
                               GROUP BY event_type HAVING count(*) > 1)) AS t6,
        (SELECT count(*) FROM silver v WHERE v.step = s.batch_seq AND v.event_type IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM gold g WHERE g.step = s.batch_seq AND g.event_type = v.event_type)) AS t7,
        abs((SELECT coalesce(sum(event_count), 0) FROM gold g WHERE g.step = s.batch_seq)
            - (SELECT count(*) FROM silver v WHERE v.step = s.batch_seq)) AS t8
    FROM batches s)
SELECT step AS batch_seq, raw_object_key, test_name, failures FROM per_step
UNPIVOT (failures FOR test_name IN (
    t1 AS 'not_null_silver_event_id', t2 AS 'not_null_silver_event_type', t3 AS 'not_null_silver_event_ts',
    t4 AS 'not_null_gold_event_type', t5 AS 'unique_silver_event_id', t6 AS 'unique_gold_event_type',
    t7 AS 'relationships_silver_event_type', t8 AS 'reconcile_gold_event_count'))
