SELECT *
FROM (
    SELECT DISTINCT topic, kafka_partition, msg_offset, epoch_ms(broker_ts) AS broker_ms, msg_value
    FROM weblog_messages
    WHERE msg_value IS NOT NULL
)
WINDOW w AS (PARTITION BY topic, msg_value ORDER BY broker_ms, kafka_partition, msg_offset)
QUALIFY coalesce(broker_ms - lag(broker_ms) OVER w > 7200000, true)
