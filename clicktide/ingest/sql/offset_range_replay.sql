SELECT DISTINCT epoch_ms(batch_ts) AS batch_ms, topic, kafka_partition, msg_offset, from_offset,
       until_offset, timestamp_hour, action, visitor, product
FROM offset_ranges JOIN used_lines USING (topic, kafka_partition)
WHERE from_offset <= msg_offset AND msg_offset < until_offset
