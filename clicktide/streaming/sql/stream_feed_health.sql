SELECT *, row_count / sum(row_count) OVER (PARTITION BY topic, arrival_hour) AS topic_share
FROM (
    SELECT topic, kafka_partition, broker_ms // 3600000 * 3600000 AS arrival_hour,
           count(*) AS row_count,
           count(*) FILTER (field_count = 7 AND ms IS NOT NULL) AS valid_rows,
           coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
           count(*) - count(DISTINCT msg_offset) AS redelivered,
           max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets
    FROM inspected_messages
    GROUP BY ALL
)
