WITH spans AS (
    SELECT topic, kafka_partition, min(until_number) AS low, max(until_number) AS high
    FROM numbered_master
    JOIN (SELECT topic, kafka_partition, min(msg_offset) AS earliest
          FROM weblog_messages GROUP BY ALL) USING (topic, kafka_partition)
    WHERE until_number >= earliest
    GROUP BY ALL
),
fates AS (
    SELECT topic, kafka_partition, timestamp_hour,
           if(until_number > low, 'removed', 'kept') AS fate
    FROM numbered_master LEFT JOIN spans USING (topic, kafka_partition)
    UNION ALL
    SELECT topic, kafka_partition, timestamp_hour, 'inserted'
    FROM (SELECT DISTINCT * FROM used_lines) JOIN spans USING (topic, kafka_partition)
    WHERE low <= msg_offset AND msg_offset < high
)
SELECT topic, kafka_partition, timestamp_hour,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       count(*) FILTER (fate <> 'removed') AS rows_after
FROM fates
GROUP BY ALL
HAVING bool_or(fate <> 'kept')
