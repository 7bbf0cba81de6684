SELECT c.record_id, c.visitor, c.product,
       CASE WHEN e.action = 'purchase' THEN 'purchased'
            WHEN e.action = 'remove_from_cart' THEN 'removed'
            WHEN c.event_ms > epoch_ms(TIMESTAMP '2025-02-28 00:00:00') THEN 'open'
            ELSE 'abandoned' END AS outcome,
       e.record_id AS closing_record_id, e.event_ms - c.event_ms AS wait_ms
FROM weblog_records c
LEFT JOIN weblog_records e
  ON e.visitor = c.visitor AND e.product = c.product
 AND e.action IN ('purchase', 'remove_from_cart')
 AND (e.event_ms, e.record_id) > (c.event_ms, c.record_id)
 AND e.event_ms <= c.event_ms::HUGEINT + 86400000
WHERE c.action = 'add_to_cart' AND c.visitor <> '' AND c.product <> ''
QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY e.event_ms, e.record_id) = 1
