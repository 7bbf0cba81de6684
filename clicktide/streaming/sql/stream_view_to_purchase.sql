WITH hits AS (
    SELECT DISTINCT * FROM used_lines
    WHERE visitor <> '' AND ms BETWEEN broker_ms - 7200000 AND broker_ms + 7200000
)
SELECT p.topic, p.kafka_partition, p.msg_offset, p.visitor, p.product, p.ms AS purchase_ms,
       count(v.ms) AS prior_views, min(v.ms) AS first_view_ms
FROM hits p
LEFT JOIN hits v ON v.action = 'page_view' AND v.visitor = p.visitor AND v.product = p.product
                AND v.ms BETWEEN p.ms - 3600000 AND p.ms
WHERE p.action = 'purchase'
GROUP BY ALL
