SELECT p.record_id, count(t.record_id) AS touches,
       first(t.referrer ORDER BY t.event_ms, t.record_id) AS first_referrer,
       last(t.referrer ORDER BY t.event_ms, t.record_id) AS last_referrer,
       min(p.event_ms - t.event_ms) AS ms_since_last
FROM weblog_records p
LEFT JOIN weblog_records t
  ON t.visitor = p.visitor AND t.visitor <> '' AND t.referrer NOT IN ('', 'Internal')
 AND (t.event_ms, t.record_id) <= (p.event_ms, p.record_id)
 AND t.event_ms >= p.event_ms::HUGEINT - 7 * 86400000
WHERE p.action = 'purchase'
GROUP BY p.record_id
