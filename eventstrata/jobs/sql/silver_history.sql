-- Versions of each event in silver: the best row of every load time, kept where its content changes.
WITH best AS (
    SELECT * FROM bronze_events
    QUALIFY row_number() OVER (PARTITION BY event_id, ingested_at
                               ORDER BY event_ts DESC NULLS LAST, raw_object_key DESC NULLS LAST, dag_run_id DESC NULLS LAST,
                                        event_type DESC NULLS LAST, payload DESC NULLS LAST) = 1),
compared AS (
    SELECT *, row_number() OVER w = 1
              OR event_type IS DISTINCT FROM lag(event_type) OVER w
              OR event_ts IS DISTINCT FROM lag(event_ts) OVER w
              OR payload IS DISTINCT FROM lag(payload) OVER w AS starts
    FROM best WINDOW w AS (PARTITION BY event_id ORDER BY ingested_at))
SELECT event_id, row_number() OVER w AS version_no, event_type, event_ts, payload, raw_object_key,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY event_id ORDER BY ingested_at)
