SELECT DISTINCT topic, kafka_partition, msg_offset,
       CASE WHEN field_count = 0 THEN 'empty'
            WHEN field_count < 7 THEN 'too_few_fields'
            WHEN field_count > 7 THEN 'too_many_fields'
            ELSE 'bad_timestamp' END AS reason,
       field_count::INT AS field_count, msg_value
FROM inspected_messages
WHERE field_count <> 7 OR ms IS NULL
