-- The messages that are activities.
SELECT topic, kafka_partition, msg_offset, broker_ms, ms, ms - ms % 3600000 AS timestamp_hour,
       f[2] AS referrer, f[3] AS action, f[4] AS prev_page, f[5] AS visitor, f[6] AS page,
       f[7] AS product
FROM inspected_messages
WHERE field_count = 7 AND ms IS NOT NULL
