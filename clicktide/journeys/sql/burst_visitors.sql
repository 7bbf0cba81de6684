WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY visitor ORDER BY event_ms::HUGEINT
                             RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS rate
    FROM weblog_records
    WHERE visitor <> ''
)
SELECT visitor, max(rate) AS peak_rate, first(event_ms ORDER BY rate DESC, event_ms) AS peak_ms,
       min(event_ms) FILTER (rate >= 20) AS first_flag_ms, count(*) AS hits,
       count(*) FILTER (action = 'purchase') AS purchase_count
FROM rated
GROUP BY visitor
HAVING max(rate) >= 20
