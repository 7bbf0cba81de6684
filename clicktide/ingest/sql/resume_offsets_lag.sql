SELECT topic, kafka_partition, saved_offset,
       min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (pending) AS pending_messages,
       min(epoch_ms(broker_ts)) FILTER (pending) AS oldest_pending_ms,
       coalesce(saved_offset < min(msg_offset), false) AS expired
FROM (
    SELECT *, saved_offset IS NULL OR msg_offset >= saved_offset AS pending
    FROM weblog_messages FULL JOIN saved_offsets USING (topic, kafka_partition)
)
GROUP BY topic, kafka_partition, saved_offset
