WITH ranges AS (
    SELECT *,
           lag(until_number) OVER (PARTITION BY topic, kafka_partition ORDER BY until_number)
               AS from_number
    FROM (SELECT DISTINCT topic, kafka_partition, until_number FROM numbered_master)
    WHERE until_number IS NOT NULL
)
SELECT timestamp_hour, referrer, action, prev_page, page, visitor,
       regexp_replace(product, '\n\z', '') AS product, topic, kafka_partition,
       from_number AS from_offset, until_number AS until_offset
FROM numbered_master LEFT JOIN ranges USING (topic, kafka_partition, until_number)
