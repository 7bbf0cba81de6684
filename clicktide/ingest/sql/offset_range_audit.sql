WITH chained AS (
    SELECT *, max(until_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY batch_ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM (SELECT DISTINCT * FROM offset_ranges)
),
faults AS (
    SELECT topic, kafka_partition, epoch_ms(batch_ts) AS batch_ms,
           if(from_offset > reached, 'gap', 'overlap') AS kind,
           if(from_offset > reached, reached, from_offset) AS first_offset,
           if(from_offset > reached, from_offset, least(reached, until_offset)) AS end_offset
    FROM chained
    WHERE from_offset <> reached
)
SELECT *,
       (SELECT count(DISTINCT msg_offset) FROM weblog_messages m
        WHERE m.topic = f.topic AND m.kafka_partition = f.kafka_partition
          AND first_offset <= msg_offset AND msg_offset < end_offset) AS messages
FROM faults f
