WITH rejects AS (
    SELECT DISTINCT topic, kafka_partition, msg_offset, f, field_count,
           regexp_replace(regexp_replace(f[1], '^ +| +\z', '', 'g'), '\.0\z', '') AS time
    FROM inspected_messages
    WHERE field_count <> 7 OR ms IS NULL
),
timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(time, '[+-]?[0-9]+') THEN try_cast(time AS BIGINT)
        WHEN regexp_full_match(time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z')
        THEN epoch_ms(try_cast(time AS TIMESTAMP))
    END AS ms
    FROM rejects
),
mended AS (
    SELECT topic, kafka_partition, msg_offset, ms - ms % 3600000 AS timestamp_hour,
           f[2] AS referrer, f[3] AS action, f[4] AS prev_page, f[6] AS page, f[5] AS visitor,
           f[7] AS product
    FROM timed
    WHERE field_count IN (7, 8) AND f[7] <> '' AND ms IS NOT NULL
)
SELECT topic, kafka_partition, msg_offset, product IS NOT NULL AS recovered, timestamp_hour,
       referrer, action, prev_page, page, visitor, product
FROM rejects LEFT JOIN mended USING (topic, kafka_partition, msg_offset)
