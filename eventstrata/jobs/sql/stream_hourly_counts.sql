-- Hourly counts per type, dropping rows whose hour closed before the watermark of their batch.
WITH rows AS (SELECT * FROM bronze_events WHERE event_ts IS NOT NULL),
batches AS (
    SELECT ingested_at, raw_object_key, max(event_ts) AS batch_max FROM rows GROUP BY 1, 2),
marks AS (
    SELECT ingested_at, raw_object_key,
           max(batch_max) OVER (ORDER BY ingested_at, raw_object_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 6 HOUR AS watermark
    FROM batches)
SELECT date_trunc('hour', r.event_ts) AS window_start, r.event_type, count(*) AS event_count
FROM rows r JOIN marks m USING (ingested_at, raw_object_key)
WHERE m.watermark IS NULL OR date_trunc('hour', r.event_ts) + INTERVAL 1 HOUR > m.watermark
GROUP BY 1, 2
