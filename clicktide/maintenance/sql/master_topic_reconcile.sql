WITH batches AS (
    SELECT topic, kafka_partition, until_offset, min(from_offset) AS from_offset
    FROM offset_ranges
    WHERE batch_ts <= TIMESTAMPTZ '2025-03-17 00:00:00+00' AND from_offset < until_offset
    GROUP BY ALL
),
counted AS (
    SELECT *,
           (SELECT count(DISTINCT msg_offset) FROM used_lines l
            WHERE l.topic = b.topic AND l.kafka_partition = b.kafka_partition
              AND b.from_offset <= msg_offset AND msg_offset < b.until_offset) AS expected_rows,
           (SELECT count(*) FROM numbered_master m
            WHERE m.topic = b.topic AND m.kafka_partition = b.kafka_partition
              AND m.until_number = b.until_offset) AS stored_rows
    FROM batches b
)
SELECT *,
       CASE WHEN stored_rows = expected_rows THEN 'ok'
            WHEN stored_rows < expected_rows THEN 'lost'
            ELSE 'surplus' END AS status
FROM counted
