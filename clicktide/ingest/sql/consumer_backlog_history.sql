WITH reached AS (
    SELECT topic, kafka_partition, epoch_ms(broker_ts) AS arrival, (
        SELECT min(epoch_ms(batch_ts)) FROM offset_ranges r
        WHERE r.topic = m.topic AND r.kafka_partition = m.kafka_partition
          AND r.until_offset > m.msg_offset
    ) AS batch_ms
    FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, broker_ts FROM weblog_messages) m
),
waits AS (SELECT *, if(batch_ms < arrival, arrival, batch_ms) AS passing FROM reached),
events AS (
    SELECT topic, kafka_partition, arrival AS ms, 1 AS change, NULL AS wait FROM waits
    UNION ALL
    SELECT topic, kafka_partition, passing, -1, passing - arrival FROM waits WHERE passing NOT NULL
),
timed AS (SELECT *, ms - (ms % 3600000 + 3600000) % 3600000 AS hour_ms FROM events),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY topic, kafka_partition ORDER BY ms)::BIGINT AS backlog
    FROM (FROM timed UNION ALL SELECT topic, kafka_partition, hour_ms, 0, NULL, hour_ms FROM timed)
)
SELECT topic, kafka_partition, hour_ms,
       count(*) FILTER (change = 1) AS arrived, count(*) FILTER (change = -1) AS passed,
       max(backlog) AS peak_backlog, arg_max(backlog, ms) AS end_backlog, max(wait) AS max_wait_ms
FROM levels
GROUP BY topic, kafka_partition, hour_ms
