-- The activities that the master dataset does not hold yet.
SELECT l.*
FROM used_lines l LEFT JOIN saved_offsets USING (topic, kafka_partition)
WHERE saved_offset IS NULL OR msg_offset >= saved_offset
