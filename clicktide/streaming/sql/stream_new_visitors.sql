SELECT visitor, broker_ms AS first_seen_ms, referrer, page, product
FROM used_lines ANTI JOIN master_activity USING (visitor)
WHERE visitor <> ''
WINDOW w AS (PARTITION BY visitor ORDER BY broker_ms, topic, kafka_partition, msg_offset)
QUALIFY row_number() OVER w = 1
