-- Gold recomputed from scratch over the bronze rows loaded by the end of every load day.
WITH days AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS snapshot_date FROM bronze_events),
upto AS (
    SELECT d.snapshot_date, b.* FROM days d JOIN bronze_events b
      ON b.ingested_at < CAST(d.snapshot_date + INTERVAL 1 DAY AS TIMESTAMP)),
silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY snapshot_date, event_id
            ORDER BY ingested_at DESC NULLS LAST, event_ts DESC NULLS LAST,
                     raw_object_key DESC NULLS LAST, dag_run_id DESC NULLS LAST,
                     event_type DESC NULLS LAST, payload DESC NULLS LAST) AS rn
        FROM upto)
    WHERE rn = 1)
SELECT snapshot_date, event_type, count(*) AS event_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM silver GROUP BY snapshot_date, event_type
