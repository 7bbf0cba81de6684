-- The records that have a visitor, numbered by `step` and by `session` within the visitor.
SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY step) AS session
FROM (
    SELECT *, row_number() OVER w AS step,
           coalesce(event_ms::HUGEINT - lag(event_ms) OVER w > 1800000, true)::INT AS opens
    FROM weblog_records
    WHERE visitor <> ''
    WINDOW w AS (PARTITION BY visitor ORDER BY event_ms, record_id)
)
