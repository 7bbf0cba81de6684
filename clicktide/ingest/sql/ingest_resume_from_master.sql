SELECT topic, kafka_partition, timestamp_hour,
       count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
FROM (
    SELECT topic, kafka_partition, timestamp_hour, true AS is_old FROM master_activity
    UNION ALL
    SELECT topic, kafka_partition, timestamp_hour, false FROM new_lines
)
GROUP BY ALL
